"""Read delimited files as rows of ``(file_name, record_id, raw_text)``, where ``record_id`` increases in file order.

A logical file is a single object, optionally gzipped, or a directory of ``part-*`` files ordered by name. Quoted
fields can span lines, so record boundaries depend on all preceding text. Small objects are read whole and split in
one step, while larger ones are read line by line in parallel input splits. Both methods produce the same records.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from mirrorhouse.functions.delimited import Dialect, split_records
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.operators.lines import lines_to_records
from mirrorhouse.sources import storage

# Maximum uncompressed size of an object that is read into memory whole.
WHOLE_PIECE_BYTES = 64 << 20

# Upper bound on gzip's compression ratio.
GZIP_BEST_RATIO = 1032

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Number of low bits in a record ID for the position within the part file. The high bits hold the part file's index.
_PLACE_BITS = 40


def read_records(
    spark: SparkSession,
    folder: str,
    dialect: Dialect,
    names: Collection[str] | None = None,
    keep_gzip_suffix: bool = False,
) -> DataFrame:
    """Read undecoded records from the files directly under ``folder``, optionally restricted to ``names``."""
    file_name = logical_name(spark, folder, keep_gzip_suffix)
    is_selected = (
        file_name.isNotNull() if names is None else file_name.isin(list(names))
    )
    max_uncompressed_bytes = F.col("_metadata.file_size") * F.when(
        _source_file_name().endswith(".gz"), GZIP_BEST_RATIO
    ).otherwise(1)
    is_large = max_uncompressed_bytes > WHOLE_PIECE_BYTES
    part_key = F.struct(
        file_name.alias("file_name"), F.xxhash64(_source_file_name()).alias("name_hash")
    ).alias("piece")
    listing_df = list_objects(spark.read, folder).filter(is_selected)
    has_large_files, has_multipart_files = listing_df.agg(
        F.bool_or(is_large), F.count("*") > F.count_distinct(file_name)
    ).first()

    def read_text(whole_text: bool) -> DataFrame:
        return spark.read.text(
            folder, wholetext=whole_text, lineSep="\n", recursiveFileLookup=True
        ).filter(is_selected)

    exploded_records = F.posexplode(
        split_records(_strip_bom(F.col("value")), dialect)
    ).alias("place", "raw_text")
    records_df = (
        read_text(whole_text=True)
        .filter(~is_large)
        .select(part_key, "value")
        .select("piece", exploded_records)
    )
    if has_large_files:
        lines_df = (
            read_text(whole_text=False)
            .filter(is_large)
            .select(part_key, "_metadata.file_block_start", "value")
        )
        records_df = records_df.unionByName(
            lines_to_records(lines_df.toDF("piece", "split", "line"), dialect)
        )
    record_id = F.col("place").cast("bigint")
    if has_multipart_files:
        part_rank = F.row_number().over(
            Window.partitionBy(file_name).orderBy(
                _zero_pad_numbers(_source_file_name()), _source_file_name()
            )
        )
        records_df = skew_join(
            records_df,
            storage.materialize(
                listing_df.select(part_key, part_rank.alias("rank")), "pieces"
            ),
            ["piece"],
        )
        record_id += F.shiftleft(F.col("rank").cast("bigint") - 1, _PLACE_BITS)
    return records_df.select(
        "piece.file_name", record_id.alias("record_id"), "raw_text"
    )


def list_objects(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List non-empty objects as ``(path, modificationTime, length, content)``. Content is read only if selected."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(folder, "binaryFile", schema, recursiveFileLookup=True)


def logical_name(
    spark: SparkSession, folder: str, keep_gzip_suffix: bool = False
) -> Column:
    """Return the logical file name of a scanned object, or null for objects in other subdirectories of ``folder``.

    ``X``, ``X.gz`` and ``X/part-*`` all map to ``X``. Filtering on this column prunes the file listing, so other
    objects are never opened.
    """
    depth = len(
        [segment for segment in storage.full_uri(spark, folder).split("/") if segment]
    )
    path = F.col("_metadata.file_path")
    entry_name = _percent_decode(
        F.regexp_extract(
            path, rf"\A(?:[^/]++/++){{{depth}}}([^/]++)(?:/part-[^/]++)?\z", 1
        )
    )
    return F.when(
        entry_name != "",
        entry_name if keep_gzip_suffix else F.regexp_replace(entry_name, r"\.gz\z", ""),
    )


def _source_file_name() -> Column:
    return F.col("_metadata.file_name")


def _zero_pad_numbers(name: Column) -> Column:
    """Pad every number to twenty digits, so that ``part-9`` sorts before ``part-10``."""
    return F.regexp_replace(
        F.regexp_replace(name, r"\d+", "0" * 20 + "$0"), r"0*(\d{20})", "$1"
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
