"""A versioned Parquet table for streaming jobs and incremental refreshes.

Each version stores only its inserted or updated rows, and writing a version is idempotent. This makes it
safe to replay a micro-batch or repeat a refresh without rewriting the table. Every part is sorted, so
lookups skip files and pages that cannot contain their keys. Small recent parts are compacted periodically,
and a large old part only once the newer ones add up to its size, which limits write amplification.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.operators.frames import literal_frame
from bounceback.operators.ranges import key_range_filter
from bounceback.sources.schemas import to_ddl
from bounceback.sources.storage import children, get_input_state, publish, published

VERSION = "table_version"
# Above this many parts, the recent ones are compacted to keep reads cheap.
_MOST_PARTS = 32


class _TablePart(NamedTuple):
    """A folder covering the versions from ``after`` (exclusive) to ``version`` (inclusive)."""

    version: int
    after: int
    folder: str


class VersionedTable:
    """A table stored under ``path``. Writes are upserts if ``keys`` is given, and appends otherwise.

    Parts are sorted by ``order``, which defaults to the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._order = list(order or keys)
        self._stored_schema = f"{schema}, {VERSION} bigint"
        self._committed: dict[str, str] = {}

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        """Return whether a table with at least one committed version exists at ``path``."""
        return _find_latest_change_path(spark, path) is not None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and keys of its latest version."""
        if not (latest_path := _find_latest_change_path(spark, path)):
            raise FileNotFoundError(f"no step has been written at {path}")
        df = spark.read.parquet(latest_path)
        return cls(
            spark,
            path,
            to_ddl(dict(df.drop(VERSION).dtypes)),
            df.schema[VERSION].metadata["keys"],
        )

    def versions(self) -> list[int]:
        """Return the latest version in each part, oldest first."""
        return [part.version for part in self._parts()]

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return any(committed >= version for committed in self.versions())

    def write(self, rows: DataFrame, version: int) -> None:
        """Write rows (at most one per key) as ``version``, unless it or a later version is already committed."""
        if not self.has(version):
            versioned = rows.select(
                "*",
                F.lit(version)
                .cast("bigint")
                .alias(VERSION, metadata={"keys": self.keys}),
            )
            ordered = (
                versioned.sortWithinPartitions(*self._order)
                if self._order
                else versioned
            )
            publish(
                self.spark, f"{self.path}/changes/{version:012d}", ordered.write.parquet
            )
        if len(parts := self._parts()) > _MOST_PARTS:
            sizes = [
                get_input_state(self.spark, part.folder).byte_count for part in parts
            ]
            compactable_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(keep=next(compactable_indices, len(parts) - 2))

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.read_versioned().drop(VERSION)

    def read_versioned(self) -> DataFrame:
        """Return the table's current rows, each with the version that wrote it."""
        return self._current(self._parts())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``.

        ``keys_df`` is evaluated several times. The first key column must be an integer.
        """
        pruned = self._scan(self._parts()).where(
            key_range_filter(keys_df, self.keys[0])
        )
        return self._newest(
            pruned.join(keys_df.select(*self.keys), self.keys, "left_semi")
        ).drop(VERSION)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the ``keep`` oldest parts into one snapshot. Superseded folders are never read again."""
        parts = self._parts()
        if len(parts) > keep + 1:
            rows = self._current(parts[keep:])
            if self._order:
                rows = rows.repartitionByRange(*self._order).sortWithinPartitions(
                    *self._order
                )
            name = f"{parts[-1].version:012d}" + (
                f"-after-{parts[keep - 1].version:012d}" if keep else ""
            )
            publish(self.spark, f"{self.path}/snapshots/{name}", rows.write.parquet)

    def _parts(self) -> list[_TablePart]:
        """Return the fewest parts that cover all versions, oldest first. Uncommitted versions are ignored."""
        candidates = []
        for kind in ("changes", "snapshots"):
            for name in children(self.spark, f"{self.path}/{kind}"):
                version, _, after = name.partition("-after-")
                if version.isdigit():
                    start = int(version) - 1 if kind == "changes" else int(after or -1)
                    candidates.append(
                        _TablePart(int(version), start, f"{self.path}/{kind}/{name}")
                    )
        active_parts: list[_TablePart] = []
        cached_folders, self._committed = self._committed, {}
        for part in sorted(candidates, key=lambda part: (-part.version, part.after)):
            is_needed = not active_parts or part.version <= active_parts[-1].after
            if is_needed and (
                data_folder := cached_folders.get(part.folder)
                or published(self.spark, part.folder)
            ):
                self._committed[part.folder] = data_folder
                active_parts.append(part._replace(folder=data_folder))
        return active_parts[::-1]

    def _current(self, parts: Sequence[_TablePart]) -> DataFrame:
        if len(parts) < 2 or not self.keys:
            return self._scan(parts)
        # The oldest part is usually by far the largest, so anti-join it with the changes instead of sorting it.
        changes = self._scan(parts[1:])
        unchanged = self._scan(parts[:1]).join(changes, self.keys, "left_anti")
        return self._newest(changes).unionByName(unchanged)

    def _scan(self, parts: Sequence[_TablePart]) -> DataFrame:
        if not parts:
            return literal_frame(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(part.folder for part in parts)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
        return (
            rows.withColumn("_age", F.row_number().over(newest_first))
            .where("_age = 1")
            .drop("_age")
        )


def _find_latest_change_path(spark: SparkSession, path: str) -> str | None:
    names = filter(str.isdigit, reversed(children(spark, f"{path}/changes")))
    return next(
        filter(None, (published(spark, f"{path}/changes/{name}") for name in names)),
        None,
    )
