"""Jobs on catalog tables: building the feature table in the warehouse, and bucketing its fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bounceback.clinical.feature_table import standard_cohort, standard_features
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import ENCOUNTER_KEYED_TABLES, Warehouse
from bounceback.columns import ENCOUNTER
from bounceback.plans.extraction import require_unique_encounters
from bounceback.session import run_in_parallel
from bounceback.sources import catalog
from bounceback.sources.schemas import CATALOG_TABLES

# A database containing the sixteen tables under their default names, or a mapping from each table to its catalog name.
Sources = str | Mapping[str, str]


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing settings. Use enough buckets that one task can read a bucket of the largest fact table."""

    buckets: int = 256


def run_named_extraction(
    spark: SparkSession,
    sources: Sources,
    target_table: str,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Build the standard feature table from catalog tables or views, and publish it as ``target_table``.

    The sources are not modified. A rerun overwrites the target, and an interrupted run leaves it unchanged.
    """
    warehouse = Warehouse.named(
        spark, _resolve_table_names(sources), target_table.rpartition(".")[0]
    )
    catalog.resolve_database(spark, target_table)
    features = standard_features(warehouse, standard_cohort(warehouse, spec), spec)
    return catalog.publish_table(features, target_table, require_unique_encounters)


def run_bucketing(
    spark: SparkSession,
    sources: Sources,
    target_database: str,
    layout: BucketLayout = BucketLayout(),
) -> DataFrame:
    """Write copies of the fact tables bucketed by encounter, so that later builds avoid shuffling them.

    The other tables become views of their sources. Existing targets are skipped, so a rerun resumes a partial
    run, and a newer warehouse snapshot needs its own database. Returns the target admissions table.
    """
    source_names = _resolve_table_names(sources)
    target_names = catalog.qualify_table_names(target_database, CATALOG_TABLES)
    tables = catalog.read_catalog_tables(spark, source_names, CATALOG_TABLES)
    publish_bucketed = partial(
        catalog.publish_bucketed_table, key=ENCOUNTER, count=layout.buckets
    )
    run_in_parallel(
        spark,
        *(
            partial(publish_bucketed, tables[name], target_names[name])
            for name in ENCOUNTER_KEYED_TABLES
        ),
    )
    for name in sorted(tables.keys() - ENCOUNTER_KEYED_TABLES):
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {target_names[name]} AS SELECT * FROM {source_names[name]}"
        )
    return spark.table(target_names["admissions"])


def _resolve_table_names(sources: Sources) -> Mapping[str, str]:
    return (
        catalog.qualify_table_names(sources, CATALOG_TABLES)
        if isinstance(sources, str)
        else sources
    )
