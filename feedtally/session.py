"""Spark session helpers for configuration, parallelism and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Keep the last value for duplicate JSON keys; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the next aggregation could have reused the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_DEFAULT_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for unattended jobs. Without `master`, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName("feedtally")
    if master:
        builder = builder.master(master)
    merged_settings = (
        _DEFAULT_SESSION_SETTINGS | REQUIRED_SETTINGS | dict(settings or {})
    )
    return builder.config(map=merged_settings).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply `REQUIRED_SETTINGS` to a session that may have been built elsewhere."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost Spark cannot estimate from input size."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimiser recognises as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but expensive rows, fixing the partition count so AQE cannot coalesce."""
    return df.repartition(parallelism(df.sparkSession), *partition_cols)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
