"""Helpers for writing test tables and comparing results against reference SQL."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bounceback.definitions import build_sql
from bounceback.operators.rules import INLINE_SETTING
from bounceback.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from bounceback.sources.schemas import TABLES
from bounceback.sources.storage import MANIFEST

# Force small test inputs through the code paths meant for large, skewed tables.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_SETTING: "40",
    BROADCAST_SETTING: "0",
    INLINE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "decimal(9,1)": pa.decimal128(9, 1),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet with the table's declared schema, filling missing columns with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, skip: Iterable[str] = (), **tables: list[dict]) -> str:
    """Write every input table not in ``skip`` to ``folder``. Tables that are not provided are written empty."""
    for table_name in TABLES.keys() - set(skip):
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def get_published_folder(output_path: Path | str) -> Path:
    """Resolve the published folder from the output's manifest, as a non-Spark reader would."""
    return Path(
        output_path, json.loads(Path(output_path, MANIFEST).read_text())["folder"]
    )


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def get_stage_metrics(spark: SparkSession, metric: str = "inputRecords") -> Counter:
    """Return a metric for each recent stage, keyed by stage ID. Defaults to the number of rows read from files."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    sc.listenerBus().waitUntilEmpty()
    no_filter = jvm.java.util.ArrayList()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        sc.statusStore()
        .stageList(no_filter, False, False, no_quantiles, no_filter)
        .take(200)
    )
    return Counter(
        {
            stage.stageId(): getattr(stage, metric)()
            for stage in map(stages.apply, range(stages.size()))
        }
    )


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _order(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return 1, tuple(map(_order, value)) if isinstance(value, list | tuple) else value


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = sorted(actual, key=_order), sorted(expected, key=_order)
    assert len(actual) == len(expected)
    assert [
        pair for pair in zip(actual, expected, strict=True) if not _values_match(*pair)
    ][:3] == []


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, folder: str
) -> None:
    columns, rows = run_sql(folder, build_sql(query_name))
    assert result.columns == columns
    assert_same_rows(collect_rows(result), rows)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
