"""Staging area that stores landed files as gzipped UTF-8 text, in chunks that can be read in parallel.

Each file is a ``file_name=X`` partition. Its ``first_id=N`` chunks, in numeric order, hold the decoded records
unchanged, each terminated by a line feed. A record with an unclosed quote cannot be separated from the next one
by parsing, so the offsets of all records in such a chunk are stored in a sidecar table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.charset import non_ascii_characters
from mirrorhouse.functions.delimited import Dialect, is_complete_record, split_records
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.session import WriteMetrics, create_local_dataframe
from mirrorhouse.sources import storage

# Gzip is not splittable, so a chunk only holds records whose ids differ in these low bits, and is also capped by size.
PIECE_ID_BITS = 17
PIECE_BYTES = 32 << 20

_BOUNDS = "_bounds/pieces"


class StageChangedError(RuntimeError):
    """Raised when the records read back do not match those staged, e.g. because another job overwrote the stage."""


def stage_files(
    records: DataFrame, path: str, dialect: Dialect, within: Sequence[str] = ()
) -> int:
    """Decode ``(file_name, record_id, raw_text)`` rows, overwrite ``path`` with them, and return the record count.

    Large files are written by multiple tasks. ``within`` lists extra partition columns, such as the drop folder,
    that are nested above ``file_name``.
    """
    chunk_cols = [*within, "file_name", "first_id"]
    chunked_df = _assign_chunks(records, chunk_cols[:-1], dialect)
    text = F.col("text")
    is_ambiguous = (text.contains('"') | text.contains("\n")) & ~is_complete_record(
        text, Dialect(dialect.separator)
    )
    metrics = WriteMetrics(records=F.count("*"), unclear=F.count_if(is_ambiguous))
    with storage.replacing(records.sparkSession, path) as temp_path:
        sorted_df = metrics.watch(chunked_df).sortWithinPartitions(
            *chunk_cols, "record_id"
        )
        sorted_df.select(*chunk_cols, text).write.partitionBy(*chunk_cols).text(
            temp_path, compression="gzip"
        )
        if metrics.counts()["unclear"]:
            bounds = F.sort_array(
                F.collect_list(F.struct("start", F.octet_length(text).alias("length")))
            )
            chunks_df = chunked_df.groupBy(*chunk_cols, "ids").agg(
                bounds.alias("bounds"), F.bool_or(is_ambiguous).alias("unclear")
            )
            chunks_df.filter("unclear").select(*chunk_cols, "bounds").write.parquet(
                f"{temp_path}/{_BOUNDS}"
            )
    return metrics.counts()["records"]


def read_stage(
    spark: SparkSession, path: str, dialect: Dialect, within: Sequence[str] = ()
) -> DataFrame:
    """Read the staged files as ``(file_name, record_id, text)``, one row per original record."""
    file_cols = [*within, "file_name"]
    file_ddl = ", ".join(f"{name} string" for name in file_cols)
    if not any(
        name.startswith(f"{file_cols[0]}=") for name in storage.list_names(spark, path)
    ):
        return create_local_dataframe(
            spark, [], f"{file_ddl}, record_id bigint, text string"
        )
    # Spark reads an empty partition value back as null.
    chunks_df = (
        spark.read.schema(f"value string, {file_ddl}, first_id bigint")
        .text(path, wholetext=True)
        .fillna("", file_cols)
    )
    texts = split_records(F.col("value"), Dialect(dialect.separator))
    if storage.exists(spark, f"{path}/{_BOUNDS}"):
        schema = f"{file_ddl}, first_id bigint, bounds array<struct<start: int, length: int>>"
        chunks_df = skew_join(
            chunks_df,
            spark.read.schema(schema).parquet(f"{path}/{_BOUNDS}"),
            [*file_cols, "first_id"],
        )
        texts = F.coalesce(_split_at_offsets(F.col("value"), F.col("bounds")), texts)
    records = chunks_df.select(
        *file_cols, "first_id", F.posexplode(texts).alias("place", "text")
    )
    return records.selectExpr(*file_cols, "first_id + place AS record_id", "text")


def validate_record_count(path: str, staged_count: int, read_count: int) -> None:
    """Raise ``StageChangedError`` if ``read_count`` differs from ``staged_count``."""
    if read_count != staged_count:
        raise StageChangedError(
            f"{staged_count} records were staged in {path}, but {read_count} were read back"
        )


def get_staged_file_stats(
    spark: SparkSession, path: str, dialect: Dialect, within: Sequence[str] = ()
) -> DataFrame:
    """Count the records, uncompressed bytes and non-ASCII characters actually stored in each staged file."""
    by_file = read_stage(spark, path, dialect, within).groupBy(*within, "file_name")
    return by_file.agg(
        F.count("*").alias("record_count"),
        F.sum(F.octet_length("text") + 1).alias("byte_count"),
        F.sum(F.length(non_ascii_characters(F.col("text")))).alias("non_ascii_chars"),
    )


def _assign_chunks(
    records: DataFrame, place: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Compute each record's decoded ``text``, its chunk's ``first_id`` and its byte offset there, in one shuffle."""
    # Each chunk is written to its own file anyway, so letting Spark coalesce these partitions gains nothing.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = records.withColumn(
        "ids", F.shiftright("record_id", PIECE_ID_BITS)
    ).repartition(num_partitions, *place, "ids")
    decoded_df = partitioned_df.select(
        *place, "ids", "record_id", dialect.decode(F.col("raw_text")).alias("text")
    )
    running_window = (
        Window.partitionBy(*place, "ids")
        .orderBy("record_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.octet_length("text") + 1
    offset = F.col("before")
    is_chunk_start = (offset == 0) | (offset % PIECE_BYTES + size >= PIECE_BYTES)
    return decoded_df.withColumn(
        "before", F.sum(size).over(running_window) - size
    ).withColumns(
        {
            "first_id": F.max(F.when(is_chunk_start, F.col("record_id"))).over(
                running_window
            ),
            "start": (
                offset - F.max(F.when(is_chunk_start, offset)).over(running_window)
            ).cast("int"),
        }
    )


def _split_at_offsets(text: Column, bounds: Column) -> Column:
    """Split ``text`` at the byte ranges in ``bounds``. The outer transform casts it to binary once, not per record."""

    def slice_records(content: Column) -> Column:
        return F.transform(
            bounds,
            lambda span: F.substring(content, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return F.transform(F.array(text.cast("binary")), slice_records)[0]
