"""Parquet input readers. Each table is stored as ``<name>.parquet``, either a single file or a folder of files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bounceback.columns import EXTRACT, FEATURE_TABLE, POINT_IN_TIME_TABLE
from bounceback.sources.schemas import TABLES, enforce_schema, to_ddl
from bounceback.sources.storage import get_input_state, resolve_input_path
from bounceback.sources.versioned import VersionedTable


def table_path(folder: str, table_name: str) -> str:
    """Return the path of the named table within a folder."""
    return posixpath.join(folder, f"{table_name}.parquet")


def extract_path(folder: str) -> str:
    """Return the path of the stay extract, the input to the modelling jobs."""
    return table_path(folder, "stay_extract")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or a published table. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    return spark.read.parquet(resolve_input_path(spark, path))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a folder and validate it against its expected schema."""
    path = table_path(folder, table_name)
    return enforce_schema(read_parquet(spark, path), TABLES[table_name], path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a modelling input: a delivered extract or a table written by one of this package's jobs."""
    df = (
        VersionedTable.open(spark, path).read()
        if VersionedTable.lies_at(spark, path)
        else read_parquet(spark, path)
    )
    if ("admit_date", "date") not in df.dtypes:
        return enforce_schema(df, EXTRACT, path)
    return enforce_schema(
        df, POINT_IN_TIME_TABLE if "lymphoma" in df.columns else FEATURE_TABLE, path
    )


def read_extract_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the modelling input in a folder."""
    return read_extract(spark, extract_path(folder))


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader, overriding ``maxFileAge``, whose default silently skips files over a week old."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table from a folder as a stream of incoming files."""
    if get_input_state(spark, table_path(folder, table_name)).byte_count:
        read_table(spark, folder, table_name)
    reader = create_file_stream_reader(
        spark, to_ddl(TABLES[table_name]), files_per_batch
    )
    # The file source only accepts a single-file table if its path is a glob pattern.
    return reader.parquet(table_path(folder, "{" + table_name + "}"))
