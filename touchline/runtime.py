"""Spark session setup, the shared working directory, and concurrent execution of actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.filesystem import resolve_hadoop_path

Code = TypeVar("Code", bound=Callable)

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One game can be a third of a feed, so splitting its join partition is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and the duplicate rows of a hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# A player or lineup row takes about 5 bytes in Parquet, 50 in a shuffle and 200 in a sort. With
# Spark's default partition sizes, a task would get millions of rows and spill them at full width.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM does not JIT-compile larger methods, such as one that casts all columns of a wide row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
ROWS_PER_PARTITION = 250_000
BROADCAST_BYTES = 32 * 2**20
SETTINGS = SKEW_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A task writes to only a few season partitions, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site of every column takes longer than planning most jobs does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("touchline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply default settings without overriding values already set on the session."""
    for key, value in settings.items():
        spark.conf.set(key, spark.conf.get(key, value))


def tune_shuffle_partitions(*dfs: DataFrame) -> int:
    """Configure the session to shuffle the largest DataFrame in partitions of bounded size.

    AQE coalesces small partitions but never adds any, so the initial partition count is raised
    to suit the row count. Returns the number of full partitions in the largest DataFrame.
    """
    spark = dfs[0].sparkSession
    apply_defaults(spark, SKEW_SETTINGS | TASK_SETTINGS)
    num_partitions = max(df.count() for df in dfs) // ROWS_PER_PARTITION
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, default_partitions)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
    return num_partitions


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a DataFrame of scalar columns if its measured size is within ``BROADCAST_BYTES``.

    Spark's own threshold ignores the other side of the join, which here is a full table of wide
    rows. No hint is added if the session has disabled automatic broadcast joins.
    """
    if keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return keys
    string_bytes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in keys.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, F.lit(16 * (len(keys.columns) + 1)).cast("long"))
    total_bytes = keys.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(keys) if total_bytes <= BROADCAST_BYTES else keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/touchline/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store results materialized within the block in a temporary directory, deleted on exit."""
    temp_dir = new_folder(spark, "steps")
    token = _steps_folder.set(temp_dir)
    try:
        yield
    finally:
        _steps_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, lasting: bool = False
) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, using ``spark`` if given.

    The result is computed once, survives executor loss and has a known size, so Spark broadcasts
    it only when it really is small. Joining against a plain scan also lets AQE split a skewed
    partition on the other side, which an aggregate in the same stage prevents.
    If ``lasting`` is true, the result is kept after the enclosing ``temporary_steps`` block exits.
    """
    spark = spark or rows.sparkSession
    temp_dir = None if lasting else _steps_folder.get()
    path = f"{temp_dir}/{uuid.uuid4().hex}" if temp_dir else new_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently. Return their results, or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def runs_in_tasks(obj: Code) -> Code:
    """Register a callable's module to be pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[obj.__module__])
    return obj
