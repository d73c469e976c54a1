"""Helpers for tree model tests: synthetic stays and tracking of the Spark jobs launched by an action."""

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bounceback.columns import ENCOUNTER, LABEL
from bounceback.models.classifiers import Classifier, EncodedSet
from bounceback.models.encoding import Encoder
from tests.support import collect_rows

NUMERIC_COLUMNS = ["strong", "weak", "signed", "rare", "constant"]


def make_synthetic_stays(
    spark: SparkSession, num_rows: int, seed: int = 1
) -> DataFrame:
    """Generate stays whose label depends mostly on ``strong`` and less on ``weak``, ``signed`` and nullable ``ward``."""
    rng = np.random.default_rng(seed)
    strong = rng.normal(size=num_rows)
    weak = rng.integers(0, 6, num_rows)
    signed = rng.integers(-40, 40, num_rows)
    ward = rng.choice(["east", "west", "north", None], num_rows)
    bed = rng.integers(0, 9, num_rows).astype(str)
    latent_score = (
        1.5 * strong
        + 0.3 * weak * (ward == "east")
        - 0.02 * signed
        + rng.logistic(size=num_rows)
    )
    numeric_features = zip(
        NUMERIC_COLUMNS,
        (strong, weak, signed, rng.binomial(1, 0.2, num_rows), np.ones(num_rows)),
        strict=True,
    )
    columns = {
        ENCOUNTER: np.arange(num_rows),
        LABEL: (latent_score > 0).astype("int32"),
        **dict(numeric_features),
        "ward": ward,
        "bed": bed,
    }
    return spark.createDataFrame(pa.table(columns))


def make_encoded_set(stays_df: DataFrame) -> EncodedSet:
    return EncodedSet.of(
        stays_df, Encoder.fit(stays_df, NUMERIC_COLUMNS, ["ward", "bed"])
    )


def collect_labels_and_scores(
    classifier: Classifier, stays_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and predicted probabilities, sorted by encounter key."""
    _, labels, probabilities, _ = np.array(
        sorted(collect_rows(classifier.score(stays_df, [ENCOUNTER, LABEL])))
    ).T
    return labels, probabilities


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    spark_context = spark.sparkContext
    job_group_id = uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    return spark_context.statusTracker().getJobIdsForGroup(job_group_id)
