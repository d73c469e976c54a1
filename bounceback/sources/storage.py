"""Shared storage for intermediate results that survive executor loss, and for atomically published outputs.

Outputs are write-once and committed through a manifest. Each attempt writes to its own folder under
``<output>/_attempts``, and ``<output>/manifest.json`` then points to the completed attempt. Folders are never
renamed, because an object store would have to copy every file. Readers resolve the manifest, so they
never see a partial output, and existing data is never overwritten or deleted.
"""

import hashlib
import json
import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bounceback.session import run_in_parallel

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MANIFEST = "manifest.json"
_ATTEMPTS_FOLDER = "_attempts"
_RUN_MARKER_PREFIX = "_run-"

_log = logging.getLogger(__name__)
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


class OutputConflictError(RuntimeError):
    """Raised when an output path contains data that this run must not reuse or delete."""


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no input at {path}")


class InputState(NamedTuple):
    """File or folder metadata used for change detection."""

    path: str
    modified: int
    file_count: int
    byte_count: int


def get_input_state(spark: SparkSession, path: str) -> InputState:
    """Return the current metadata of an input, which must exist."""
    require_input(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return InputState(
        str(status.getPath()),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if shared_folder is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="bounceback-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (scratch_folders := _scoped_folders.get(None)) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so long-running jobs do not accumulate them."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitions and row order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so downstream reads benefit from column pruning."""
    return stage_to_path(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", compression
    )


def stage_to_path(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Like ``staged``, but write to the given new path, for data that must outlive the current ``scratch_scope``."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def published(spark: SparkSession, path: str) -> str | None:
    """Return the committed data folder of the output at ``path``, or None if it has no manifest yet.

    Raise ``OutputConflictError`` if files have been added or removed since the commit.
    """
    fs, manifest_path = _get_fs_and_path(spark, f"{path}/{MANIFEST}")
    if not fs.exists(manifest_path):
        return None
    with closing(fs.open(manifest_path)) as stream:
        manifest = json.loads(bytes(stream.readAllBytes()))
    if manifest != _build_manifest(spark, path, manifest["folder"]):
        raise OutputConflictError(
            f"the files of {path} are no longer those of its manifest"
        )
    return f"{path}/{manifest['folder']}"


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Return the committed data folder if a job published the input, otherwise ``path`` itself.

    Raise ``FileNotFoundError`` if the input is missing or incomplete.
    """
    require_input(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not (
        fs.isDirectory(hadoop_path)
        and fs.exists(hadoop_path.suffix(f"/{_ATTEMPTS_FOLDER}"))
    ):
        return path
    if folder := published(spark, path):
        return folder
    raise FileNotFoundError(
        f"there is no input at {path}: the job that writes it has not finished"
    )


def write_attempt(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Call ``write`` on a new, uncommitted attempt folder and return the folder's path relative to ``path``."""
    name = f"{_ATTEMPTS_FOLDER}/{uuid4().hex}"
    fs, attempt_path = _get_fs_and_path(spark, f"{path}/{name}")
    try:
        write(f"{path}/{name}")
    except BaseException:
        fs.delete(attempt_path, True)
        raise
    return name


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write and commit an output at ``path`` unless one is already committed, and return its data folder."""
    if folder := published(spark, path):
        _log.info("%s is already complete", path)
        return folder
    if set(children(spark, path)) - {_ATTEMPTS_FOLDER}:
        raise OutputConflictError(f"{path} exists but is not a complete output")
    name = write_attempt(spark, path, write)
    _commit(spark, path, name)
    _log.info("published %s", path)
    return f"{path}/{name}"


def _build_manifest(spark: SparkSession, path: str, name: str) -> dict[str, str | int]:
    state = get_input_state(spark, f"{path}/{name}")
    return {
        "folder": name,
        "file_count": state.file_count,
        "byte_count": state.byte_count,
    }


def _commit(spark: SparkSession, path: str, name: str) -> None:
    """Write a temporary manifest next to the attempt and rename it, so no store exposes a partial manifest."""
    fs, manifest_path = _get_fs_and_path(spark, f"{path}/{MANIFEST}")
    _, temp_path = _get_fs_and_path(spark, f"{path}/{name}.json")
    with closing(fs.create(temp_path)) as stream:
        stream.write(json.dumps(_build_manifest(spark, path, name), indent=2).encode())
    if fs.exists(manifest_path) or not fs.rename(temp_path, manifest_path):
        raise OutputConflictError(
            f"could not publish {path}; is another run writing there?"
        )


class JobOutput:
    """The output folder of a job run. A rerun resumes from the outputs already published.

    The folder is marked with a fingerprint of the job's settings and input file metadata. A run with
    different settings or changed inputs is rejected, so results from different runs never mix.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Iterable[str], *settings: object
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        run_signature = repr(
            [settings, [get_input_state(spark, path) for path in inputs]]
        )
        marker_name = (
            _RUN_MARKER_PREFIX + hashlib.sha256(run_signature.encode()).hexdigest()[:16]
        )
        if any(
            name.startswith(_RUN_MARKER_PREFIX) and name != marker_name
            for name in children(spark, folder)
        ):
            raise OutputConflictError(
                f"{folder} belongs to a run with other inputs or settings"
            )
        fs, marker_path = _get_fs_and_path(spark, self.path(marker_name))
        fs.createNewFile(marker_path)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def files(self, name: str, write: Callable[[str], None]) -> str:
        """Publish an output in any format unless it is already published, and return its data folder."""
        return publish(self.spark, self.path(name), write)

    def read(self, name: str) -> DataFrame:
        """Read a table published by this job."""
        return self.spark.read.parquet(resolve_input_path(self.spark, self.path(name)))

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Return the published table. If it is missing, build it and publish it only if ``check`` passes."""

        def write(path: str) -> None:
            build().write.parquet(path)
            if check:
                check(self.spark.read.parquet(path))

        return self.spark.read.parquet(self.files(name, write))

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Return several independent published tables, building any missing ones in parallel."""
        tasks = (partial(self.table, name, build) for name, build in builders.items())
        return dict(zip(builders, run_in_parallel(self.spark, *tasks), strict=True))
