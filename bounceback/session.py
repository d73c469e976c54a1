"""SparkSession setup for the CLI, and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning for a single-job application. These settings do not affect results.
JOB_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A feature build or a micro-batch compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders slow every compilation, and there is only one session.
    "spark.sql.artifact.isolation.enabled": "false",
}
_MAX_CODEGEN_FIELDS = 40


def start_session(job_name: str) -> SparkSession:
    """Get or create the session for a job. Master, memory and the checkpoint directory come from spark-submit."""
    return (
        SparkSession.builder.appName(f"bounceback {job_name}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, isolating them from other jobs and threads."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def create_wide_table_session(spark: SparkSession) -> SparkSession:
    """Create a session for feature table jobs that disables whole-stage codegen for operators with many columns.

    Fusing those operators generates a method too large to JIT-compile, so the JVM interprets it for every row.
    """
    return clone_session(
        spark, {"spark.sql.codegen.maxFields": str(_MAX_CODEGEN_FIELDS)}
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Concurrently run steps that launch their own Spark jobs, and return the results in argument order.

    Tree fitting and report writing are sequences of short jobs that leave the cluster idle in between.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others wait."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_computing_{self.attrname}", Lock()):
            return super().__get__(instance, owner)
