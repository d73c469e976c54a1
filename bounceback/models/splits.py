"""Split stays into datasets of exact sizes.

Sampling expects materialized input with one row per encounter. Split assignments are expressions over the keys
and the label, so they can be applied to wide rows without a shuffle or a join.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.columns import ADMIT_KEY, ENCOUNTER, LABEL, PATIENT
from bounceback.functions.numbers import flag
from bounceback.operators.sampling import sample_exact, ticket
from bounceback.sources.storage import checkpoint_rows

QUARTER = Fraction(1, 4)
FIFTH = Fraction(1, 5)
# Time-based splits train on stays admitted before this date key.
FIT_PERIOD_END = 20190101


def labelled_rows(extract: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1, including duplicates."""
    return extract.where(F.col(LABEL).isin(0, 1))


def labelled_stays(extract: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated key, label and given columns of encounters labelled 0 or 1."""
    return labelled_rows(extract).selectExpr(ENCOUNTER, LABEL, *columns).distinct()


def in_fit_period() -> Column:
    """Return whether a stay was admitted in the training period, or null if its admission key is null."""
    return F.col(ADMIT_KEY) < FIT_PERIOD_END


def sample_condition(
    stays: DataFrame,
    size: int | Fraction,
    seed: int,
    purpose: str,
    key: str = ENCOUNTER,
) -> Column:
    """Return a predicate that samples an exact number or fraction (rounded up) of the stays."""
    return sample_exact(stays, ticket(seed, purpose, key), size).includes


def undersample_condition(
    stays: DataFrame, seed: int, negatives: int | None = None
) -> Column:
    """Return a predicate that keeps all positives and samples ``negatives`` negatives (default: one per positive)."""
    is_positive = F.col(LABEL) == 1
    sample_size = stays.where(is_positive).count() if negatives is None else negatives
    return is_positive | sample_condition(
        stays.where(~is_positive), sample_size, seed, "negatives"
    )


def assign_train_test(
    stays: DataFrame, seed: int, test_share: Fraction = QUARTER
) -> Column:
    """Assign a random fraction of stays to ``test`` and the rest to ``train``. A patient can appear in both."""
    return F.when(sample_condition(stays, test_share, seed, "test"), "test").otherwise(
        "train"
    )


def split_by_patient(
    stays: DataFrame, seed: int, test_share: Fraction = QUARTER
) -> DataFrame:
    """Add ``set_name`` from a random train/test split by patient. A stay with a null patient is its own group."""
    group_key = ticket(
        seed, "test patients", F.col(PATIENT).isNull(), F.coalesce(PATIENT, ENCOUNTER)
    )
    keyed_df = stays.withColumn("_group", group_key)
    test_sample = sample_exact(
        checkpoint_rows(keyed_df.select("_group").distinct()),
        F.col("_group"),
        test_share,
    )
    return keyed_df.withColumn(
        "set_name", F.when(test_sample.includes, "test").otherwise("train")
    ).drop("_group")


def assign_balanced_sets(
    stays: DataFrame, seed: int, negatives: int | None = None
) -> Column:
    """Assign each labelled stay to ``holdout``, ``fit``, ``validation`` or ``unused``.

    A quarter is held out with its original class balance. The rest is balanced by undersampling
    negatives, and a quarter of the balanced data becomes the validation set.
    """
    is_holdout = sample_condition(stays, QUARTER, seed, "holdout")
    is_sampled = undersample_condition(stays.where(~is_holdout), seed, negatives)
    is_validation = sample_condition(
        stays.where(~is_holdout & is_sampled), QUARTER, seed, "validation"
    )
    return (
        F.when(is_holdout, "holdout")
        .when(~is_sampled, "unused")
        .when(is_validation, "validation")
        .otherwise("fit")
    )


def class_balance(stays: DataFrame) -> DataFrame:
    """Return the class counts and positive rate for each ``set_name``."""
    return stays.groupBy("set_name").agg(
        F.count("*").alias("stay_count"),
        F.expr(f"count_if({LABEL} = 1) AS positive_count"),
        F.expr(f"count_if({LABEL} = 0) AS negative_count"),
        F.avg(LABEL).alias("positive_share"),
    )


def assign_folds(
    df: DataFrame, num_folds: int, seed: int, key: str = ENCOUNTER
) -> Column:
    """Assign each distinct key to a random 0-based fold. Fold sizes differ by at most one."""
    cumulative_samples = (
        sample_condition(df, Fraction(k, num_folds), seed, "folds", key)
        for k in range(1, num_folds)
    )
    return sum((flag(~in_sample) for in_sample in cumulative_samples), F.lit(0))
