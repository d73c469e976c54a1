"""Access to the hospital warehouse's eleven schema-validated tables and the metadata shared by all jobs."""

from collections.abc import Callable, Iterable, Mapping
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, PATIENT
from bounceback.operators.frames import union_all
from bounceback.operators.rules import RuleSet
from bounceback.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from bounceback.session import locked_cached_property, run_in_parallel
from bounceback.sources import catalog
from bounceback.sources.schemas import (
    DIMENSION_KINDS,
    CATALOG_TABLES,
    WAREHOUSE_TABLES,
    enforce_schema,
)
from bounceback.sources.storage import staged
from bounceback.sources.tables import read_parquet, table_path

# Fact tables that the feature build aggregates and joins by encounter.
ENCOUNTER_KEYED_TABLES = (
    "flowsheet_values",
    "acuity_scores",
    "procedure_events",
    "diagnosis_events",
    "admissions",
)


class Warehouse:
    """Tables read with ``load`` and validated on first use. ``store_by_encounter`` stages a cohort for joins with them."""

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        store_by_encounter: Callable[[DataFrame, str], DataFrame] = staged,
    ):
        self.store_by_encounter = store_by_encounter
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Create a warehouse from a folder of ``<name>.parquet`` tables."""
        return cls(lambda name: read_parquet(spark, table_path(folder, name)))

    @classmethod
    def named(
        cls, spark: SparkSession, names: Mapping[str, str], workspace: str | None = None
    ) -> Self:
        """Create a warehouse from catalog tables or views, validating all sixteen ``CATALOG_TABLES`` up front.

        If the fact tables are bucketed by encounter and ``workspace`` names a writable database, cohorts
        are staged with the same bucketing, so the in-stay features need no shuffle.
        """
        tables = catalog.read_catalog_tables(spark, names, CATALOG_TABLES)
        dimensions = (
            tables.pop(name).withColumn("lookup_kind", F.lit(kind))
            for name, kind in DIMENSION_KINDS.items()
        )
        tables["lookups"], stage_fn = union_all(dimensions), staged
        for name in reversed(ENCOUNTER_KEYED_TABLES):
            buckets = catalog.get_bucket_info(spark, names[name], ENCOUNTER)
            if buckets and not buckets.are_even:
                tables[name] = catalog.disable_bucketed_scan(tables[name], ENCOUNTER)
            elif buckets and workspace:
                stage_fn = partial(
                    catalog.stage_bucketed,
                    key=ENCOUNTER,
                    count=buckets.count,
                    database=workspace,
                )
        return cls(tables.__getitem__, stage_fn)

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared schema enforced."""
        if name not in self._tables:
            self._tables[name] = enforce_schema(
                self._load(name), WAREHOUSE_TABLES[name], name
            )
        return self._tables[name]

    def open(self, *names: str) -> None:
        """Validate the named tables and prefetch the metadata needed for query planning, in parallel."""
        properties = {
            "admissions": "hot_patients",
            "coding_rules": "rules",
            "diagnosis_terms": "_term_count",
        }
        loaders = (
            (
                partial(getattr, self, properties[name])
                if name in properties
                else partial(self.table, name)
            )
            for name in names
        )
        run_in_parallel(SparkSession.active(), *loaders)

    def filtered(self, **conditions: Column) -> Self:
        """Return a copy of this warehouse with each named table filtered by its condition."""
        return self._with(
            {
                name: self.table(name).where(condition)
                for name, condition in conditions.items()
            }
        )

    def only(self, keys_df: DataFrame, key: str, *names: str) -> Self:
        """Return a copy with the named tables semi-joined to ``keys_df``, which must be small enough to broadcast."""
        broadcast_keys = F.broadcast(keys_df.select(key))
        return self._with(
            {
                name: self.table(name).join(broadcast_keys, key, "left_semi")
                for name in names
            }
        )

    def _with(self, overrides: dict[str, DataFrame]) -> Self:
        clone = copy(self)
        clone._tables = self._tables | overrides
        return clone

    def lookup(self, kind: str, key: str) -> DataFrame:
        """Return a small dimension table with its key renamed to the fact table's join key.

        No broadcast hint is set: Spark chooses a broadcast or shuffle join based on file size.
        """
        return (
            self.table("lookups")
            .where(F.col("lookup_kind") == kind)
            .withColumnRenamed("lookup_key", key)
        )

    @locked_cached_property
    def rules(self) -> RuleSet:
        """The site's code lists and recoding rules."""
        return RuleSet(self.table("coding_rules"))

    @locked_cached_property
    def hot_patients(self) -> HotKeys:
        """Skewed patient keys with too many stays for one task, such as a shared 'unknown' record."""
        return find_hot_keys(self.table("admissions"), [PATIENT])

    def join_by_patient(
        self, stays: DataFrame, features: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Left-join ``features``, which must be unique per patient and ``extra_keys``, onto stays, salting hot keys."""
        return salted_join(
            stays,
            features,
            [PATIENT, *extra_keys],
            "left",
            self.hot_patients,
            ENCOUNTER,
        )

    def join_by_diagnosis(
        self, events: DataFrame, terms: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join diagnosis events to ``terms``, broadcasting it if small.

        ``terms`` must have no more rows than ``diagnosis_terms``, whose row count is used as the size estimate.
        """
        return events.join(
            broadcast_if_small(terms, self._term_count), "diagnosis_key", how
        )

    @locked_cached_property
    def _term_count(self) -> int:
        return self.table("diagnosis_terms").count()


def warehouse_paths(folder: str, names: Iterable[str] = WAREHOUSE_TABLES) -> list[str]:
    """Return the input paths of the named warehouse tables in ``folder`` (all tables by default)."""
    return [table_path(folder, name) for name in names]
