"""Drop folders: landing zones for files from the source system."""

from __future__ import annotations

import zlib
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from mirrorhouse.functions.delimited import Dialect
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources import storage
from mirrorhouse.sources.files import list_objects, logical_name, read_records

LANDED_RECORDS = "record_id bigint, folder string, file_name string, landed_at timestamp_ntz, raw_text string"

_SIGNATURE_SCHEMA = "file_name string, signature bigint"


class Drop(Protocol):
    """A folder of landed files. Each file must be delivered atomically."""

    @property
    def name(self) -> str:
        """An identifier that is unique among the drop folders feeding the same warehouse."""

    def files(self) -> DataFrame:
        """Return ``(file_name, landed_at, signature)`` for non-empty files. Redelivery changes the signature."""

    def empty_files(self) -> DataFrame:
        """Return ``(file_name, signature)`` for files delivered with no records."""

    def records(
        self, dialect: Dialect, names: Collection[str] | None = None
    ) -> DataFrame:
        """Return ``(file_name, record_id, raw_text)`` for all files or only ``names``. IDs increase in file order."""

    def arrivals(self) -> DataFrame:
        """Return a stream that emits each ``file_name`` at least once after the file first lands."""

    def wake_ups(self) -> DataFrame:
        """Return a stream that triggers a micro-batch after every delivery, even when a file name is reused."""


@dataclass(frozen=True)
class FileDrop:
    """A filesystem folder that executors can read. ``X.gz`` is listed as ``X`` unless ``keep_gzip_suffix`` is set."""

    spark: SparkSession
    path: str
    keep_gzip_suffix: bool = False

    @cached_property
    def name(self) -> str:
        uri = storage.full_uri(self.spark, self.path)
        return f"{uri.rpartition('/')[2]}-{zlib.crc32(uri.encode()):08x}"

    def files(self) -> DataFrame:
        return _aggregate_file_metadata(
            self._listing(self.spark.read), "path", "length", "modificationTime"
        )

    def empty_files(self) -> DataFrame:
        suffix = "" if self.keep_gzip_suffix else ".gz"
        mtimes = storage.empty_files(self.spark, self.path)
        return create_local_dataframe(
            self.spark,
            [(name.removesuffix(suffix), mtime) for name, mtime in mtimes.items()],
            _SIGNATURE_SCHEMA,
        )

    def records(
        self, dialect: Dialect, names: Collection[str] | None = None
    ) -> DataFrame:
        return read_records(
            self.spark, self.path, dialect, names, self.keep_gzip_suffix
        )

    def arrivals(self) -> DataFrame:
        return self._listing(_stream_reader(self.spark)).select("file_name")

    def wake_ups(self) -> DataFrame:
        # Spark's file source picks up each path only once, so poll with a rate source that emits one row per trigger.
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        objects_df = list_objects(reader, self.path)
        file_name = logical_name(self.spark, self.path, self.keep_gzip_suffix)
        listing_df = objects_df.withColumn("file_name", file_name).drop("content")
        landed_at = F.col("modificationTime").cast("timestamp_ntz")
        return listing_df.filter("file_name IS NOT NULL").withColumn(
            "landed_at", landed_at
        )


@dataclass(frozen=True)
class RecordDrop:
    """A drop folder backed by a Parquet table, where each landed record is a row with a new ID."""

    spark: SparkSession
    path: str
    name: str

    def files(self) -> DataFrame:
        return _aggregate_file_metadata(self._rows(), "record_id", "landed_at")

    def empty_files(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], _SIGNATURE_SCHEMA)

    def records(
        self, dialect: Dialect, names: Collection[str] | None = None
    ) -> DataFrame:
        records_df = self._rows().select("file_name", "record_id", "raw_text")
        return (
            records_df
            if names is None
            else records_df.filter(F.col("file_name").isin(list(names)))
        )

    def arrivals(self) -> DataFrame:
        stream_df = stream_parquet(self.spark, self.path, LANDED_RECORDS)
        return stream_df.filter(F.col("folder") == self.name).select("file_name")

    def wake_ups(self) -> DataFrame:
        return self.arrivals()

    def _rows(self) -> DataFrame:
        return (
            self.spark.read.schema(LANDED_RECORDS)
            .parquet(self.path)
            .filter(F.col("folder") == self.name)
        )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = _stream_reader(spark).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only through a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader with a high ``maxFileAge``. The default skips files over a week older than the newest seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def _aggregate_file_metadata(df: DataFrame, *signature_columns: str) -> DataFrame:
    return df.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.bit_xor(F.xxhash64(*signature_columns)).alias("signature"),
    )
