"""Run vectorized Python inside Spark tasks, on bounded slices of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.session import work_folder
from mirrorhouse.sources import storage

# A task's intermediate arrays take roughly 20x the memory of the text slice being processed.
SLICE_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless the session already has it as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        name.endswith(f"/{_ARCHIVE}") for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{work_folder(spark, 'package')}/{_ARCHIVE}"
    storage.create_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(storage.full_uri(spark, path))


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks expect it: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 32) + 0.5) / 2**32


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of whole texts, producing one value per text.

    ``func`` is broadcast along with any model it is bound to, so the model must have a fixed size. Only the text is
    sent to Python; other columns stay in the JVM. Both sides hold entire Arrow batches in memory, so the session's
    batch size limit is set to ``SLICE_BYTES`` unless already configured.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                broadcast_func.value(texts[text_slice])
                for text_slice in text_slices(texts)
            )
            # Workers are reused, and Arrow's memory pool would otherwise withhold freed pages from later tasks.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter and field that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Batch texts into slices of at most ``SLICE_BYTES``. An oversized text gets its own slice and is not split."""
    return bounded_slices(np.asarray(pc.binary_length(texts)), SLICE_BYTES)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop
