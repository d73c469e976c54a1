"""Streaming ingestion and scoring of stay extracts delivered by another hospital."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import (
    ADMIT_KEY,
    ENCOUNTER,
    EXTRACT,
    FEATURE_TABLE,
    FEATURES,
    LABEL,
)
from bounceback.functions.dates import is_real_date
from bounceback.functions.numbers import flag
from bounceback.models.classifiers import Classifier, EncodedSet, fit_booster
from bounceback.models.encoding import Encoder
from bounceback.models.spec import UNVALIDATED_MODELS, ModelSpec
from bounceback.models.splits import in_fit_period, labelled_rows
from bounceback.operators.frames import literal_frame, union_all
from bounceback.operators.ranges import key_range_filter
from bounceback.sources import csv_files
from bounceback.sources.schemas import to_ddl
from bounceback.sources.storage import published, create_scratch_folder, staged
from bounceback.sources.tables import read_table, stream_table
from bounceback.sources.versioned import VersionedTable
from bounceback.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_versioned_stream,
    create_stream_output,
    filter_new_keys,
    deduplicate_new_rows,
)

_SCORES_SCHEMA = (
    f"{ENCOUNTER} bigint, in_training int, probability double, prediction int"
)

_log = logging.getLogger(__name__)


def get_quarantine_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the table of rows and whole files rejected by ``run_csv_import``, with source file and reason."""
    return VersionedTable(
        spark, f"{output_folder}/quarantine", to_ddl(csv_files.REJECTED_ROW_SCHEMA)
    )


def run_csv_import(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid rows from new CSV files to the typed ``extract`` table, and rejected rows to ``quarantine``.

    Each file is loaded exactly once across runs. Duplicate rows are kept, and a file with an invalid
    header does not block other files. The modelling jobs use ``extract`` as their input.
    """
    output = create_stream_output(spark, output_folder, csv_folder, "csv import")

    def validate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        accepted, rejected = csv_files.validate_deliveries(batch_df)
        get_quarantine_table(spark, output.folder).write(rejected, batch_id)
        return accepted

    table = VersionedTable(spark, output.path("extract"), to_ddl(FEATURE_TABLE))
    return write_versioned_stream(
        csv_files.stream_deliveries(spark, csv_folder, pace.files_per_batch),
        output,
        table,
        validate_batch,
        pace,
    )


def run_extract_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate overlapping extract deliveries into ``stays``, keeping one full row per encounter."""
    output = create_stream_output(spark, output_folder, folder, "extract stream")
    table = VersionedTable(
        spark, output.path("stays"), to_ddl(EXTRACT), order=[ENCOUNTER]
    )
    deliveries = stream_table(spark, folder, "stay_extract", pace.files_per_batch)
    return write_versioned_stream(
        deliveries,
        output,
        table,
        lambda batch_df, _: deduplicate_new_rows(batch_df, table, ENCOUNTER),
        pace,
    )


def compute_monthly_class_balance(stays: DataFrame) -> DataFrame:
    """Count total, labelled and positive stays per admission month. Stays without a valid date go in month 0."""
    month = F.when(
        is_real_date(ADMIT_KEY), F.expr(f"int({ADMIT_KEY} div 100)")
    ).otherwise(0)
    counts = stays.groupBy(month.alias("admit_month")).agg(
        F.count("*").alias("stay_count"),
        F.expr(f"count_if({LABEL} IN (0, 1)) AS labelled_count"),
        F.expr(f"count_if({LABEL} = 1) AS positive_count"),
    )
    return counts.withColumn(
        "positive_share", F.try_divide("positive_count", "labelled_count")
    )


def run_scoring_stream(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    spec: ModelSpec = UNVALIDATED_MODELS,
) -> DataFrame:
    """Append one risk score per incoming stay to ``scores``, always using the same saved ``classifier``.

    The classifier is trained on labelled stays from the training period as soon as both classes are present.
    Until then, stays are recorded in ``unscored`` and returned with null scores. The first batch with a
    trained classifier backfills their scores.
    """
    output = create_stream_output(spark, output_folder, folder, "scoring stream", spec)
    table = VersionedTable(
        spark, output.path("scores"), _SCORES_SCHEMA, order=[ENCOUNTER]
    )
    unscored = VersionedTable(
        spark, output.path("unscored"), _SCORES_SCHEMA, order=[ENCOUNTER]
    )

    def is_trained() -> bool:
        return published(spark, output.path("classifier")) is not None

    def read_training_data() -> DataFrame:
        return labelled_rows(read_table(spark, folder, "stay_extract")).where(
            in_fit_period()
        )

    def train(path: str) -> None:
        train_df = read_training_data()
        fit_booster(
            EncodedSet.of(train_df, Encoder.fit(train_df)), spec.rounds, spec
        ).save(spark, path)
        training_keys = train_df.select(
            ENCOUNTER, F.lit(1).alias("in_training")
        ).distinct()
        training_keys.sortWithinPartitions(ENCOUNTER).write.parquet(
            f"{path}/trained_on"
        )

    @cache
    def load_or_train_classifier() -> tuple[Classifier, DataFrame]:
        model_path = output.files("classifier", train)
        return Classifier.load(spark, model_path), spark.read.parquet(
            f"{model_path}/trained_on"
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if (
            not is_trained()
            and read_training_data().select(LABEL).distinct().count() < 2
        ):
            _log.warning(
                "no stay is scored yet: training needs stays of both labels from the fit period"
            )
            incoming = batch_df.select(
                ENCOUNTER,
                flag(F.col(LABEL).isin(0, 1) & in_fit_period()).alias("in_training"),
            )
            empty_df = literal_frame(spark, [], _SCORES_SCHEMA)
            unscored.write(
                union_all(
                    [
                        empty_df,
                        filter_new_keys(incoming.distinct(), unscored, ENCOUNTER),
                    ]
                ),
                batch_id,
            )
            return empty_df
        classifier, training_keys = load_or_train_classifier()
        stays_to_score = (
            read_table(spark, folder, "stay_extract")
            if batch_id and table.read().isEmpty()
            else batch_df
        )
        scores = staged(
            filter_new_keys(
                classifier.score(stays_to_score, [ENCOUNTER]), table, ENCOUNTER
            ),
            "batch",
        )
        pruned_training_keys = training_keys.where(key_range_filter(scores, ENCOUNTER))
        return scores.join(pruned_training_keys, ENCOUNTER, "left").fillna(
            0, ["in_training"]
        )

    stays = stream_table(spark, folder, "stay_extract", pace.files_per_batch)
    scored = write_versioned_stream(
        stays.selectExpr(ENCOUNTER, LABEL, ADMIT_KEY, *FEATURES),
        output,
        table,
        score_batch,
        pace,
    )
    return scored if is_trained() else unscored.read()


def stream_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available deliveries and return the monthly class balance of the stored stays."""
    return compute_monthly_class_balance(
        run_extract_stream(
            spark, folder, create_scratch_folder(spark, "extract-stream")
        )
    )


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available stays and return their risk scores from a booster trained on stays before 2019."""
    return run_scoring_stream(
        spark, folder, create_scratch_folder(spark, "scoring-stream")
    )
