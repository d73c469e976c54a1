"""Read and write the CSV format used to exchange feature tables between hospitals.

Files have a header and an optional byte-order mark, escape quotes by doubling them, format dates as ``M/d/yy``
and leave nulls empty. Line endings (CRLF, LF or CR) and column naming conventions (``AvgLos`` for ``avg_los``)
can vary by file. Quoted fields may span lines, so files are not splittable and each is read by one task:
deliver large tables as multiple files.

Headers of any length are also parsed on the executors and validated as a DataFrame. Only the names of files
that cannot be read with the same options as the majority are collected to the driver for separate handling.
"""

import csv
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bounceback.columns import DATES, EXTRACT
from bounceback.functions.dates import date_to_short_text, short_text_to_date
from bounceback.operators.frames import (
    limit_per_partition,
    literal_frame,
    text_array,
    union_all,
)
from bounceback.session import create_wide_table_session, clone_session
from bounceback.sources.schemas import SchemaError, to_ddl
from bounceback.sources.storage import resolve_input_path, staged
from bounceback.sources.tables import create_file_stream_reader

_READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}
# Read each file as exactly one partition, without splitting large files or combining small ones.
_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_HEADER_SCAN_LINE_LIMITS = (2, 256, 65_536, 2**31 - 1)
# A record with up to this many extra fields is rejected as malformed instead of failing the read.
_MAX_EXTRA_COLUMNS = 20_480
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

DELIVERED_ROW_SCHEMA = {**EXTRACT, "unparsed_record": "string", "source_file": "string"}
REJECTED_ROW_SCHEMA = {**DELIVERED_ROW_SCHEMA, "reject_reason": "string"}


@dataclass(frozen=True)
class CsvStyle:
    """Date format for CSV exports: ``short`` is the hospital exchange format, ``iso`` is ``yyyy-MM-dd``."""

    dates: str = "short"

    def __post_init__(self):
        if self.dates not in ("short", "iso"):
            raise ValueError("dates are written as 'short' or as 'iso'")


EXCHANGE_STYLE = CsvStyle()


def write_csv(table: DataFrame, path: str, style: CsvStyle = EXCHANGE_STYLE) -> None:
    """Export a table as CSV, one file per partition, preserving values exactly."""
    date_cols = [
        name
        for name, dtype in table.dtypes
        if dtype == "date" and style.dates == "short"
    ]
    table.withColumns(
        {name: date_to_short_text(name) for name in date_cols}
    ).write.options(**_WRITE_OPTIONS).csv(path)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with matching headers as string columns, using the first file's column names."""
    paths = [resolve_input_path(spark, path)]
    headers_df = _read_headers(spark, paths)
    if not (first_header := headers_df.orderBy("source_file").first()):
        raise FileNotFoundError(f"there is no CSV file at {path}")
    mismatches_df = headers_df.select(
        "source_file", _find_header_mismatch(first_header.names).alias("reason")
    ).dropna()
    if mismatch := mismatches_df.orderBy("source_file").first():
        raise SchemaError(": ".join(mismatch))
    schema = StructType(
        [StructField(name, StringType()) for name in first_header.names]
    )
    return union_all(_read_by_line_ending(spark, paths, headers_df, schema))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a folder, without opening the files."""
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_batch
    ).format("binaryFile")
    return reader.load(resolve_input_path(spark, folder)).select("path")


def validate_deliveries(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a batch of files into accepted rows, with typed dates, and rejected rows, with a reject reason.

    A file with an invalid header is not parsed and yields a single rejected row with its path. The other files are
    parsed once and staged, so reading the results does not parse them again.
    """
    spark = create_wide_table_session(batch_df.sparkSession)
    reason = F.when(F.col("unparsed_record").isNotNull(), "malformed record")
    for name in DATES:
        reason = reason.when(
            F.col(name).isNotNull() & short_text_to_date(name).isNull(),
            f"unreadable {name}",
        )
    dfs = [literal_frame(spark, [], to_ddl(REJECTED_ROW_SCHEMA))]
    # Batch size is bounded, so collecting is safe. Deduplicate, as a glob-like file name can cause repeated paths.
    if paths := sorted({path for (path,) in batch_df.select("path").collect()}):
        headers_df = _read_headers(spark, paths).withColumn(
            "reject_reason", _find_header_mismatch(EXTRACT)
        )
        dfs.append(headers_df.select("source_file", "reject_reason").dropna())
        dfs += _read_by_line_ending(
            spark,
            paths,
            headers_df.withColumn(
                "line_end", F.expr("IF(reject_reason IS NULL, line_end, NULL)")
            ),
            StructType.fromDDL(to_ddl(EXTRACT | {"unparsed_record": "string"})),
            F.col("_metadata.file_path").alias("source_file"),
            reason.alias("reject_reason"),
            columnNameOfCorruptRecord="unparsed_record",
        )
    parsed_df = staged(union_all(dfs), "delivery")
    accepted_df = parsed_df.where("reject_reason IS NULL").selectExpr(*EXTRACT)
    accepted_df = accepted_df.withColumns(
        {name: short_text_to_date(name) for name in DATES}
    )
    return accepted_df, parsed_df.where("reject_reason IS NOT NULL")


def _escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark reads the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the header's column ``names`` and the detected ``line_end`` for each non-empty ``source_file``.

    Spark's own line ending detection would normalize line breaks inside fields. Only the first lines of each file
    are read, and the line limit is raised while any header may be truncated.
    """

    def parse_header(prefix: bytes) -> tuple[list[str], str, bool]:
        lines = prefix.splitlines(keepends=True)
        reader = csv.reader(line.decode("utf-8-sig", "replace") for line in lines)
        column_names = next(filter(None, reader), [])
        last_line = lines[reader.line_num - 1]
        return (
            column_names,
            last_line.removeprefix(last_line.rstrip(b"\r\n")).decode(),
            reader.line_num == len(lines),
        )

    @F.arrow_udf("names array<string>, line_end string, is_last boolean")
    def parse_headers(prefixes: pa.Array) -> pa.Array:
        csv.field_size_limit(sys.maxsize)
        header_type = pa.struct(
            {
                "names": pa.list_(pa.string()),
                "line_end": pa.string(),
                "is_last": pa.bool_(),
            }
        )
        return pa.array(map(parse_header, prefixes.to_pylist()), header_type)

    text_df = clone_session(spark, _ONE_TASK_PER_FILE_SETTINGS).read.text(
        _escape_glob_paths(paths), lineSep="\n"
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    prefix_agg = F.expr(
        "listagg(binary(line)) WITHIN GROUP (ORDER BY place) AS opening"
    )
    for max_lines in _HEADER_SCAN_LINE_LIMITS:
        first_lines_df = limit_per_partition(lines_df, max_lines).withColumn(
            "place", F.monotonically_increasing_id()
        )
        prefixes_df = first_lines_df.groupBy("source_file").agg(
            prefix_agg, (F.count("*") == max_lines).alias("is_cut")
        )
        parsed_df = prefixes_df.select(
            "source_file", "is_cut", parse_headers("opening").alias("header")
        )
        headers_df = staged(
            parsed_df.select("source_file", "is_cut", "header.*"), "headers"
        )
        if headers_df.where("is_cut AND is_last").isEmpty():
            break
    return headers_df


def _find_header_mismatch(expected_names: Iterable[str]) -> Column:
    """Return a message for the first mismatch in a header's ``names``, or null. Ignores case and underscores."""

    def describe_mismatch(actual: Column, expected: Column) -> Column:
        normalized_actual, normalized_expected = (
            F.lower(F.translate(name, "_", "")) for name in (actual, expected)
        )
        message = F.format_string(
            "header does not conform, it has '%.100s' in place of '%.100s'",
            actual,
            expected,
        )
        return F.when(~normalized_actual.eqNullSafe(normalized_expected), message)

    return F.get(
        F.array_compact(
            F.zip_with("names", text_array(expected_names), describe_mismatch)
        ),
        0,
    )


def _read_by_line_ending(
    spark: SparkSession,
    paths: Sequence[str],
    headers_df: DataFrame,
    schema: StructType,
    *extra_cols: Column,
    **options: str,
) -> Iterator[DataFrame]:
    """Read the files, yielding one DataFrame per distinct ``line_end``. Files without one are never opened."""
    line_seps = [
        line_sep
        for line_sep, _ in headers_df.groupBy("line_end")
        .count()
        .orderBy(F.desc("count"))
        .collect()
    ]
    default_sep = line_seps[0] if line_seps else None
    sep_overrides = dict(
        headers_df.where(~F.col("line_end").eqNullSafe(default_sep))
        .select("source_file", "line_end")
        .collect()
    )
    options = {
        **_READ_OPTIONS,
        "maxColumns": len(schema) + _MAX_EXTRA_COLUMNS,
        **options,
    }
    for line_sep in filter(None, line_seps):
        read_paths = (
            paths
            if line_sep == default_sep
            else [
                unquote(file) for file, sep in sep_overrides.items() if sep == line_sep
            ]
        )
        df = spark.read.csv(
            _escape_glob_paths(read_paths), schema, lineSep=line_sep, **options
        )
        excluded_files = list(sep_overrides) if line_sep == default_sep else []
        yield df.where(
            ~df.metadataColumn("_metadata")["file_path"].isin(excluded_files)
        ).select("*", *extra_cols)
