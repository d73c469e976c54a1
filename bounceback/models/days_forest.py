"""Random forest regression that predicts, at discharge, the days to readmission for readmitted patients."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, GAP, PATIENT, numeric_features
from bounceback.models import splits
from bounceback.models.binning import MAX_BINS
from bounceback.models.classifiers import repartition_for_fit
from bounceback.models.encoding import Encoder
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec

_OUTPUT_COLUMNS = (ENCOUNTER, PATIENT, "set_name", GAP)


def predict_days(stays: DataFrame, spec: ModelSpec = DEFAULT_MODELS) -> DataFrame:
    """Return ``predicted_days`` and ``absolute_residual`` for each point-in-time stay followed by a readmission.

    A random 20% of patients form the ``test`` set, and a random forest is trained on all stays of the rest. Stays
    that have no later admission or overlap the next one are excluded. Both columns are null without training data.
    """
    readmitted_df = splits.split_by_patient(
        stays.where(F.col(GAP) >= 0), spec.seed, splits.FIFTH
    )
    train_df = readmitted_df.where("set_name = 'train'")
    train_count, min_days, max_days = train_df.agg(
        F.count("*"), F.min(GAP), F.max(GAP)
    ).first()
    predicted_days = F.lit(None).cast("double")
    if train_count:
        encoder = Encoder.fit(train_df, numeric_features(train_df))
        forest = _build_regressor(spec).fit(
            repartition_for_fit(encoder.encode(train_df, ENCOUNTER, GAP), train_count)
        )
        readmitted_df = forest.transform(
            encoder.encode(readmitted_df, *_OUTPUT_COLUMNS)
        )
        # Clip to the training target range, which a mean of leaf values can only exceed through rounding error.
        predicted_days = F.least(
            F.greatest("prediction", F.lit(min_days)), F.lit(max_days)
        )
    return readmitted_df.select(
        *_OUTPUT_COLUMNS,
        predicted_days.alias("predicted_days"),
        F.abs(predicted_days - F.col(GAP)).alias("absolute_residual")
    )


def _build_regressor(spec: ModelSpec) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=GAP,
        numTrees=spec.days_trees,
        maxDepth=spec.days_depth,
        minInstancesPerNode=spec.days_leaf_stays,
        maxBins=MAX_BINS,
        featureSubsetStrategy="onethird",
        seed=spec.seed,
    )
