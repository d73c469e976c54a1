"""Jobs that prepare an extract for training: shuffling, sampling, splitting, balancing and encoding."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, FEATURES, LABEL, PATIENT
from bounceback.functions.numbers import flag
from bounceback.models import encoding, splits
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec
from bounceback.operators.copies import deduplicate_with_key_counts
from bounceback.operators.sampling import sample_exact, shuffled, ticket
from bounceback.session import clone_session
from bounceback.sources.storage import JobOutput, checkpoint_rows, create_scratch_folder
from bounceback.sources.tables import (
    read_extract_from_folder,
    extract_path,
    read_extract,
)

NEGATIVE_SAMPLE_SIZE = 9100
# Allow more concurrent writers than there are splits; otherwise each task sorts its rows by split before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_log = logging.getLogger(__name__)


def sample_negatives(extract_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return all non-readmitted stays, with ``in_sample`` set to 1 for exactly ``sample_size`` (or all, if fewer)."""
    negatives_df = checkpoint_rows(
        extract_df.where(F.col(LABEL) == 0).select(ENCOUNTER).distinct()
    )
    sample = sample_exact(
        negatives_df, ticket(seed, "negatives", ENCOUNTER), sample_size
    )
    if sample.size < sample_size:
        _log.warning(
            "%d negatives were asked for, but only %d exist; all are drawn",
            sample_size,
            sample.candidates,
        )
    return negatives_df.withColumn("in_sample", flag(sample.includes))


def _write_splits(
    output: JobOutput, df: DataFrame, assign_split: Callable[[DataFrame], Column]
) -> DataFrame:
    """Write deduplicated rows to ``sets``, partitioned by split. Split assignment reads only keys and labels."""

    def write_partitioned(path: str) -> None:
        counts_df = checkpoint_rows(df.groupBy(ENCOUNTER, LABEL).count())
        splits_df = deduplicate_with_key_counts(df, ENCOUNTER, counts_df).withColumn(
            "set_name", assign_split(counts_df.drop("count"))
        )
        splits_df.write.partitionBy("set_name").parquet(path)

    schema = df.withColumn("set_name", F.lit("")).schema
    return output.spark.read.schema(schema).parquet(
        output.files("sets", write_partitioned)
    )


def run_train_test_split(
    spark: SparkSession, path: str, output_folder: str, spec: ModelSpec = DEFAULT_MODELS
) -> DataFrame:
    """Deduplicate the extract and write it to ``sets``, partitioned by ``set_name`` (``train`` or ``test``)."""
    output = JobOutput(spark, output_folder, [path], "train and test", spec.seed)
    spark = clone_session(spark, _CONCURRENT_WRITER_SETTINGS)
    return _write_splits(
        output,
        read_extract(spark, path),
        partial(splits.assign_train_test, seed=spec.seed),
    )


def run_balanced_split(
    spark: SparkSession, path: str, output_folder: str, spec: ModelSpec = DEFAULT_MODELS
) -> DataFrame:
    """Deduplicate the labelled stays and write the classifiers' fit, validation and holdout splits to ``sets``."""
    output = JobOutput(
        spark, output_folder, [path], "balanced sets", spec.seed, spec.negatives
    )
    spark = clone_session(spark, _CONCURRENT_WRITER_SETTINGS)
    labelled_df = splits.labelled_rows(read_extract(spark, path))
    return _write_splits(
        output,
        labelled_df,
        partial(splits.assign_balanced_sets, seed=spec.seed, negatives=spec.negatives),
    )


def shuffled_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract's stays in a reproducible random order, numbered consecutively from 0."""
    return shuffled(
        read_extract_from_folder(spark, folder).select(ENCOUNTER).distinct(),
        ENCOUNTER,
        DEFAULT_MODELS.seed,
    )


def exact_negative_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return all non-readmitted stays, flagging a random sample of exactly 9,100."""
    return sample_negatives(
        read_extract_from_folder(spark, folder),
        NEGATIVE_SAMPLE_SIZE,
        DEFAULT_MODELS.seed,
    )


def train_test_stay_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stay to train or test, holding out a random 25% of stays."""
    splits_df = run_train_test_split(
        spark, extract_path(folder), create_scratch_folder(spark, "train-test")
    )
    return splits_df.select(ENCOUNTER, LABEL, "set_name")


def train_test_patient_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stay to train or test, holding out a random 25% of patients so that no patient is in both."""
    stays_df = checkpoint_rows(
        read_extract_from_folder(spark, folder).select(ENCOUNTER, PATIENT).distinct()
    )
    return splits.split_by_patient(stays_df, DEFAULT_MODELS.seed)


def balanced_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled stay to holdout (original class ratio), fit or validation (both balanced), or unused."""
    splits_df = run_balanced_split(
        spark, extract_path(folder), create_scratch_folder(spark, "balanced-sets")
    )
    return splits_df.select(ENCOUNTER, LABEL, "set_name")


def training_set_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and class balance of each split used to train and test the classifiers."""
    stays_df = checkpoint_rows(
        splits.labelled_stays(read_extract_from_folder(spark, folder))
    )
    return splits.class_balance(
        stays_df.withColumn(
            "set_name", splits.assign_balanced_sets(stays_df, DEFAULT_MODELS.seed)
        )
    )


def design_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the design matrix's named feature slots, fitted on stays admitted before 2019."""
    fit_df = read_extract_from_folder(spark, folder).where(splits.in_fit_period())
    return encoding.slot_table(fit_df.selectExpr(ENCOUNTER, *FEATURES).distinct())


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's nonzero design matrix entries, using a vocabulary fitted on stays admitted before 2019."""
    extract_df = read_extract_from_folder(spark, folder)
    stays_df = extract_df.selectExpr(ENCOUNTER, *FEATURES).distinct()
    return encoding.nonzero_entries(
        stays_df, ENCOUNTER, extract_df.where(splits.in_fit_period())
    )
