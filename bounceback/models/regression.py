"""Linear models of the days between a patient's stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.columns import CATEGORIES, ENCOUNTER, GAP, numeric_features
from bounceback.models import splits
from bounceback.models.absorption import AbsorbingDesign
from bounceback.models.encoding import Encoder
from bounceback.models.least_squares import Design, LinearFit
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec
from bounceback.operators.metrics import regression_metrics
from bounceback.session import locked_cached_property
from bounceback.sources.storage import checkpoint_rows

ABSORB_SETTING = "spark.bounceback.absorbedValues"
_DEFAULT_ABSORBED_VALUES = 500


class RegressionStudy:
    """Lazily fitted regressions on one extract. The label and identifiers are excluded from the features."""

    def __init__(self, extract: DataFrame, spec: ModelSpec = DEFAULT_MODELS):
        self.spec = spec
        stays_with_gap = extract.where(F.col(GAP).isNotNull())
        self._rows = stays_with_gap.selectExpr(
            ENCOUNTER, GAP, *numeric_features(extract), *CATEGORIES
        )

    @locked_cached_property
    def design(self) -> Design | AbsorbingDesign:
        """The design for all stays with a non-null gap, used for inference rather than prediction."""
        return _build_design(self._rows)

    def residual_diagnostics(self) -> DataFrame:
        """Return residual diagnostics for the no-intercept fit on all stays, in encounter order."""
        return self.design.fit(intercept=False).residual_diagnostics(
            self._rows, GAP, ENCOUNTER
        )

    @locked_cached_property
    def _split(self) -> DataFrame:
        keys = checkpoint_rows(self._rows.select(ENCOUNTER).distinct())
        return self._rows.withColumn(
            "set_name", splits.assign_train_test(keys, self.spec.seed, splits.FIFTH)
        )

    @locked_cached_property
    def predictor(self) -> LinearFit:
        """The model fitted with an intercept on a random 80% training split."""
        return _build_design(self._split.where("set_name = 'train'")).fit(
            intercept=True
        )

    def predictions(self) -> DataFrame:
        """Return each stay's train/test set, actual and predicted days, and absolute residual."""
        predicted = self.predictor.predict(
            self._split, ENCOUNTER, "set_name", GAP
        ).distinct()
        predicted = predicted.withColumnRenamed("prediction", "predicted_days")
        return predicted.withColumn(
            "absolute_residual", F.abs(F.col(GAP) - F.col("predicted_days"))
        )


def _build_design(rows: DataFrame) -> Design | AbsorbingDesign:
    """Build a design, absorbing the highest-cardinality category if it meets ``ABSORB_SETTING``. Fits are identical."""
    encoder = Encoder.fit(rows, numeric_features(rows))
    threshold = int(
        rows.sparkSession.conf.get(ABSORB_SETTING, str(_DEFAULT_ABSORBED_VALUES))
    )
    absorbable = {
        category: len(slots)
        for category, slots in encoder.category_slots.items()
        if len(slots) >= threshold
    }
    if absorbable:
        return AbsorbingDesign.of(
            rows.distinct(), encoder, GAP, max(absorbable, key=absorbable.get)
        )
    return Design.of(rows.distinct(), encoder, GAP)


def prediction_errors(predictions: DataFrame, *by: str) -> DataFrame:
    """Aggregate the squared and absolute errors of ``RegressionStudy.predictions`` by set and any ``by`` columns."""
    errors = regression_metrics(F.col("absolute_residual"))
    return predictions.groupBy("set_name", *by).agg(
        F.count("*").alias("stay_count"), *errors
    )
