"""Helpers for reading, bucketing and atomically publishing Spark catalog tables.

A table is published by writing its files to a new location and then pointing the table at that location. This is a
single catalog update, so readers see either all the old rows or all the new ones. Previous versions are not deleted,
since a query may still be reading them.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier
from bounceback.sources.schemas import SchemaError, enforce_schema
from bounceback.sources.storage import (
    OutputConflictError,
    write_attempt,
    create_scratch_folder,
)

# One task reads a whole bucket, so bucketing only helps if no bucket exceeds this multiple of the mean bucket size.
_MAX_BUCKET_SKEW = 3
_BUCKET_ID_PATTERN = r"_([0-9]+)(\.[^/]*)?\z"


class BucketInfo(NamedTuple):
    """A table's bucket count, and whether its bucket sizes are within the skew limit."""

    count: int
    are_even: bool


def qualify_table_names(database: str, tables: Iterable[str]) -> dict[str, str]:
    """Map each table to its quoted, fully qualified name in the database."""
    return {
        table: ".".join(map(quote_identifier, [*database.split("."), table]))
        for table in tables
    }


def read_catalog_tables(
    spark: SparkSession,
    names: Mapping[str, str],
    schemas: Mapping[str, Mapping[str, str]],
) -> dict[str, DataFrame]:
    """Read each table in ``schemas`` from the catalog table or view given in ``names``, reporting errors together.

    Schema validation ignores extra columns, column order and the case of column names.
    """
    missing = [
        names.get(table, table)
        for table in schemas
        if table not in names or not spark.catalog.tableExists(names[table])
    ]
    if missing:
        raise FileNotFoundError(f"there is no input at {', '.join(missing)}")
    tables, errors = {}, []
    for table, schema in schemas.items():
        df = spark.table(names[table])
        try:
            tables[table] = enforce_schema(
                df.toDF(*map(str.lower, df.columns)), schema, names[table]
            )
        except SchemaError as error:
            errors.append(str(error))
    if errors:
        raise SchemaError("\n".join(errors))
    return tables


def get_bucket_info(spark: SparkSession, name: str, key: str) -> BucketInfo | None:
    """Return bucket info, or None unless the table is bucketed by ``key`` alone. Sizes come from the file listing."""
    details = _describe_table(spark, name)
    if details.get("Bucket Columns", "").lower() != f"[{quote_identifier(key)}]":
        return None
    num_buckets = int(details["Num Buckets"])
    files_df = spark.read.format("binaryFile").load(
        details["Location"], recursiveFileLookup=True
    )
    sizes_df = files_df.groupBy(F.regexp_extract("path", _BUCKET_ID_PATTERN, 1)).agg(
        F.sum("length").alias("bytes")
    )
    max_bytes, total_bytes = sizes_df.agg(F.max("bytes"), F.sum("bytes")).first()
    return BucketInfo(
        num_buckets,
        not total_bytes or max_bytes * num_buckets <= _MAX_BUCKET_SKEW * total_bytes,
    )


def disable_bucketed_scan(df: DataFrame, key: str) -> DataFrame:
    """Apply a no-op expression to an integer bucket key so that Spark scans by file split instead of by bucket."""
    return df.withColumn(key, F.col(key).bitwiseOR(0))


def stage_bucketed(
    rows: DataFrame, purpose: str, key: str, count: int, database: str
) -> DataFrame:
    """Stage rows in buckets. Bucketing metadata requires a catalog table, so one is created and dropped immediately."""
    spark = rows.sparkSession
    table_name = f"{database}.{purpose}_{uuid4().hex}"
    _write_bucketed_table(
        rows, table_name, f"{create_scratch_folder(spark, purpose)}/rows", key, count
    )
    staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def publish_bucketed_table(rows: DataFrame, name: str, key: str, count: int) -> None:
    """Publish a table bucketed and sorted by ``key``, unless it exists. It is registered after the write completes."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        write_attempt(
            spark,
            _get_versions_path(spark, name),
            lambda path: _write_bucketed_table(rows, name, path, key, count),
        )


def publish_table(
    rows: DataFrame, name: str, validate: Callable[[DataFrame], None]
) -> DataFrame:
    """Write and validate the rows, atomically create or replace the table, and return it from the catalog.

    An existing table is replaced only if it is unpartitioned, unbucketed Parquet with the same schema.
    """
    spark = rows.sparkSession
    table_exists = rows.sparkSession.catalog.tableExists(name)
    if table_exists and not _is_plain_parquet(spark, name, rows.dtypes):
        raise OutputConflictError(
            f"{name} exists, and is not a plain Parquet table of the same columns"
        )

    def write_and_validate(path: str) -> None:
        rows.write.parquet(path)
        validate(spark.read.parquet(path))

    versions_path = _get_versions_path(spark, name)
    location = (
        f"{versions_path}/{write_attempt(spark, versions_path, write_and_validate)}"
    )
    if table_exists:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped_location}'")
    else:
        spark.catalog.createTable(
            name, location, "parquet", spark.read.parquet(location).schema
        )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def resolve_database(spark: SparkSession, name: str) -> str:
    """Return the database of a table name, defaulting to the current one. Raise if the database does not exist."""
    database = name.rpartition(".")[0] or quote_identifier(
        spark.catalog.currentDatabase()
    )
    if not spark.catalog.databaseExists(database):
        raise FileNotFoundError(f"there is no database {database}")
    return database


def _get_versions_path(spark: SparkSession, name: str) -> str:
    location = unquote(
        spark.catalog.getDatabase(resolve_database(spark, name)).locationUri
    )
    return f"{location}/{name.rpartition('.')[2].strip('`').lower()}-versions"


def _write_bucketed_table(
    rows: DataFrame, name: str, path: str, key: str, count: int
) -> None:
    """Write a bucketed table, rebalancing by bucket so each goes to one task unless AQE splits it due to skew."""
    rebalanced_df = (
        rows.withColumn("_bucket", F.pmod(F.hash(key), F.lit(count)))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    rebalanced_df.write.bucketBy(count, key).sortBy(key).saveAsTable(
        name, format="parquet", path=path
    )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        key: value
        for key, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def _is_plain_parquet(
    spark: SparkSession, name: str, dtypes: list[tuple[str, str]]
) -> bool:
    details = _describe_table(spark, name)
    has_flat_layout = not details.keys() & {"# Partition Information", "Num Buckets"}
    return (
        has_flat_layout
        and details.get("Provider", "").lower() == "parquet"
        and spark.table(name).dtypes == dtypes
    )
