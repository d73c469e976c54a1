"""Tests for building features from session catalog tables that hold synthetic hospital data."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from bounceback.cli import main
from bounceback.clinical.feature_table import in_stay_feature_groups, standard_cohort
from bounceback.clinical.spec import CARDIAC_STUDY
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, FEATURE_TABLE, pack_features
from bounceback.operators.frames import DuplicateKeyError, left_join_all, require_unique
from bounceback.plans.database import BucketLayout, run_bucketing, run_named_extraction
from bounceback.sources import catalog
from bounceback.sources.schemas import DIMENSION_KINDS, CATALOG_TABLES, SchemaError
from bounceback.sources.storage import OutputConflictError
from bounceback.sources.tables import read_table, table_path
from tests.support import assert_matches_reference_sql, collect_rows


@pytest.fixture(scope="module")
def new_database(spark, tmp_path_factory):
    def create_database() -> str:
        name = f"test_{uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp('data base')}'"
        )
        return name

    return create_database


@pytest.fixture(scope="module")
def hospital(spark, awkward_folder, new_database) -> str:
    database = new_database()
    for name in {"lookups", *CATALOG_TABLES} - DIMENSION_KINDS.keys():
        spark.catalog.createTable(
            f"{database}.{name}", table_path(awkward_folder, name), "parquet"
        )
    for name, kind in DIMENSION_KINDS.items():
        spark.sql(
            f"CREATE VIEW {database}.{name} AS SELECT * FROM {database}.lookups WHERE lookup_kind = '{kind}'"
        )
    return database


def test_extraction_matches_reference_sql_for_any_source_layout(
    spark, awkward_folder, hospital, new_database
):
    other_db = new_database()
    stays_df = read_table(spark, awkward_folder, "admissions")
    reformatted_df = stays_df.select(
        F.expr(f"{ENCOUNTER} % 2 AS half"), *map(str.upper, reversed(stays_df.columns))
    )
    reformatted_df.write.partitionBy("half").saveAsTable(
        f"{other_db}.Stays", format="orc"
    )
    table_names = catalog.qualify_table_names(hospital, CATALOG_TABLES) | {
        "admissions": f"{other_db}.Stays"
    }
    earlier_df = run_named_extraction(
        spark,
        table_names,
        f"{other_db}.features",
        replace(CARDIAC_STUDY, as_of=date(2019, 7, 1)),
    )
    assert (
        0
        < earlier_df.count()
        < run_named_extraction(spark, table_names, f"{other_db}.features").count()
    )
    assert dict(spark.table(f"{other_db}.features").dtypes) == FEATURE_TABLE
    assert_matches_reference_sql(
        pack_features(spark.table(f"{other_db}.features")),
        "stay_feature_table",
        awkward_folder,
    )


def test_errors_list_all_missing_tables_and_schema_mismatches(spark, hospital):
    table_names = catalog.qualify_table_names(hospital, CATALOG_TABLES)
    with pytest.raises(FileNotFoundError, match="people, .*gone"):
        Warehouse.named(
            spark, table_names | {"patients": "people", "durations": f"{hospital}.gone"}
        )
    spark.table(table_names["ed_visits"]).withColumn(
        ENCOUNTER, F.lit("text")
    ).createOrReplaceTempView("odd_visits")
    with pytest.raises(
        SchemaError,
        match=f"odd_visits: {ENCOUNTER} is string(.|\n)*visit_count is missing",
    ):
        Warehouse.named(
            spark,
            table_names
            | {"ed_visits": "odd_visits", "outpatient_visits": "odd_visits"},
        )


def test_publish_table_replaces_rows_atomically(spark, new_database):
    def record_count_and_validate(df):
        observed_counts.append(
            spark.catalog.tableExists(table_name) and spark.table(table_name).count()
        )
        require_unique(df, "id")

    table_name = f"{new_database()}.numbers"
    duplicates_df = spark.range(2).union(spark.range(2))
    observed_counts = []
    for row_count in (3, 5):
        with pytest.raises(DuplicateKeyError):
            catalog.publish_table(duplicates_df, table_name, record_count_and_validate)
        assert (
            catalog.publish_table(
                spark.range(row_count), table_name, record_count_and_validate
            ).count()
            == row_count
        )
    assert observed_counts == [False, False, 3, 3]
    with pytest.raises(OutputConflictError, match="same columns"):
        catalog.publish_table(
            duplicates_df.toDF("other"), table_name, record_count_and_validate
        )


def test_bucketed_fact_tables_join_cohort_without_shuffle(
    spark, awkward_folder, hospital, new_database, capsys
):
    bucketed_db = new_database()
    main(["bucket", hospital, bucketed_db, "--buckets", "3"])
    run_bucketing(spark, hospital, bucketed_db, BucketLayout(3))
    warehouse = Warehouse.named(
        spark, catalog.qualify_table_names(bucketed_db, CATALOG_TABLES), bucketed_db
    )
    cohort_df = standard_cohort(warehouse).hint("merge")
    left_join_all(
        cohort_df,
        ENCOUNTER,
        in_stay_feature_groups(warehouse, cohort_df, CARDIAC_STUDY).values(),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count(f"SortMergeJoin [{ENCOUNTER}") >= 4
        and f"Exchange hashpartitioning({ENCOUNTER}" not in plan
    )

    main(["extract-named", bucketed_db, f"{bucketed_db}.features"])
    assert_matches_reference_sql(
        pack_features(spark.table(f"{bucketed_db}.features")),
        "stay_feature_table",
        awkward_folder,
    )
    tables_df = spark.sql(f"SHOW TABLES IN {bucketed_db}").where("NOT isTemporary")
    assert {name for _, name, _ in collect_rows(tables_df)} == {
        "features",
        *CATALOG_TABLES,
    }


def test_skewed_table_is_read_without_bucketed_scan(spark, new_database, capsys):
    table_name = f"{new_database()}.events"
    events_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    catalog.publish_bucketed_table(events_df, table_name, "k", 16)
    assert (
        catalog.get_bucket_info(spark, table_name, "k") == (16, False)
        and catalog.get_bucket_info(spark, table_name, "v") is None
    )
    catalog.disable_bucketed_scan(spark.table(table_name), "k").groupBy(
        "k"
    ).count().explain()
    assert "Bucketed: false" in capsys.readouterr().out
