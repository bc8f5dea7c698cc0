"""Spark session utilities: shared working directories, concurrent actions and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    # AQE picks join strategies from runtime statistics, and may use a shuffled hash join when partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Syncing a single table generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which would slow down tables with dozens of columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let each task write a few partitions concurrently instead of first sorting all its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("mirrorhouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for one run of ``job_name`` under the directory shared by all executors."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mirrorhouse-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    A single table rarely saturates a cluster, so multi-table jobs process several at once. The threads
    inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread and yield a future that the ``with`` block can wait on."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without reading any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few config or result rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


class WriteMetrics:
    """Metrics collected during a write, avoiding a second pass over the data.

    Observe the DataFrame after its last shuffle: Spark counts each task of the write stage once, even if retried.
    """

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df`` without changing its rows. The first action populates the metrics."""
        metric_exprs = [expr.alias(name) for name, expr in self._aggregates.items()]
        return df.observe(self._observation, *metric_exprs)

    def counts(self) -> dict[str, int]:
        """Return the metrics by name, blocking until the first action has completed."""
        metrics = self._observation.get
        return {name: metrics.get(name) or 0 for name in self._aggregates}
