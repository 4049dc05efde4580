"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is kept on executors, so losing one costs no more than its running tasks.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedtally.session import is_local
from feedtally.storage.folders import Location, OwnFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_scope: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique directory shared by all executors, deleted when the `scratch_scope` exits."""
    scratch_dir = OwnFolder.below(
        Location(spark, _get_shared_root(spark)), f"feedtally-{label}"
    )
    _scope.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a `with` block or decorated function on exit.

    DataFrames are lazy and may read these directories, so write or collect them inside the scope.
    """
    scratch_dirs = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and get accurate size stats.

    If `spark` is given, the returned DataFrame belongs to that session.
    """
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "stage").uri
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, spark: SparkSession | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named aggregates, computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, spark), observation.get


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving their exact partitioning and order.

    The checkpoint is deleted when the enclosing `scratch_scope` exits.
    """
    _get_shared_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _scope.get([]).append(OwnFolder(rows.sparkSession, checkpoint_path))
    return checkpointed_df


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="feedtally-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root
