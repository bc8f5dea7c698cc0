"""Store a tokenized corpus as raw binary shards, with constant-time document lookup by key.

A store is a folder containing:

* ``shards/``: raw token IDs, unsigned and little-endian, sorted by document key. Training jobs can memory-map these
  files directly.
* ``index/``: minimal perfect hash tables that map keys to shard locations (see ``token_index``).
* ``keys/``: a Parquet table of the keys, since the index cannot enumerate them.
* ``manifest.json``: the token ID width and the ordered lists of shards and index files. It is written last.

Each task attempt writes to unique file names, and only names from attempts that Spark commits reach the manifest, so
a failed or retried task can only leave orphaned files. Executors use ``pyarrow.fs``, which supports mounted
filesystems, HDFS and the common object stores.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mirrorhouse.llm import token_index
from mirrorhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    run_starts,
)
from mirrorhouse.llm.chunks import EncodingCache, encode_texts
from mirrorhouse.llm.tasks import (
    ship_package,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from mirrorhouse.llm.token_index import SLOT_DTYPE, Key
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources import storage

TOKENS_PER_SHARD = 1 << 29
KEYS_PER_INDEX_FILE = 1 << 18

# Bulk reads split each shard into ranges of this many tokens.
TOKENS_PER_READ = 1 << 17

# Documents with the same key are sorted by a text prefix of this many characters, then by a hash of the full text.
SORT_PREFIX_LENGTH = 32

_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens bigint"


class DocumentEncoder:
    """A ``tokenizers.Tokenizer`` wrapper that appends ``end_id`` to each document and adds no other special tokens."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.end_id = end_id
        self.id_bytes = (
            2
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
            < 1 << 16
            else 4
        )
        self._in_chunks = _uses_default_pretokenizer(json.loads(definition))
        self._memo = EncodingCache()

    @classmethod
    def read(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        """Load an encoder from a tokenizer JSON file."""
        return cls(storage.read_text_file(spark, path), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs in storage format, and the offsets of the document boundaries."""
        ids, offsets = encode_texts(
            texts, self._encode_pieces, self._memo, self._in_chunks
        )
        return np.insert(
            ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            array("i", encode(piece.decode(), add_special_tokens=False).ids).tobytes()
            for piece in pieces
        ]


@dataclass(frozen=True)
class TokenStore:
    """A committed store. ``starts`` holds each shard's global token offset. Index files with no keys are ``None``."""

    folder: str
    key: str
    id_bytes: int
    shards: list[str]
    starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a store from a URI or absolute path. Neither this method nor ``get`` requires Spark."""
        with _open(f"{folder}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    def get(self, key: Key, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or ``None`` for an unknown key. Takes four reads regardless of store size."""
        (fingerprint,), (locator,) = token_index.hash_keys([key], [occurrence])
        if not (file_name := self.index_files[fingerprint % len(self.index_files)]):
            return None
        with _open(f"{self.folder}/{file_name}") as index:
            slot = token_index.find_one(index.read_at, fingerprint, locator)
        return (
            None
            if slot is None
            else self._read_ids(slot["shard"], [slot["offset"]], [slot["n_tokens"]])
        )

    def read(self, spark: SparkSession, packed_as: str | None = None) -> DataFrame:
        """Read every document in the store. See ``fetch`` for the output schema."""
        return self.fetch(
            spark.read.parquet(f"{self.folder}/keys"), "key", "occurrence", packed_as
        )

    def fetch(
        self,
        df: DataFrame,
        key: str | None = None,
        occurrence: str | None = None,
        packed_as: str | None = None,
    ) -> DataFrame:
        """Return ``(key, occurrence, start, n_tokens, ids)`` for each distinct key in ``df`` that is in the store.

        ``start`` is the document's global token offset. Without an ``occurrence`` column, each key resolves to its
        first document. ``ids`` is an array, or packed bytes if ``packed_as`` is a NumPy dtype such as ``<u4``.
        Only keys and locations are shuffled, first by index file and then by shard range.
        """
        ship_package(df.sparkSession)
        broadcast_store = df.sparkSession.sparkContext.broadcast(self)
        occurrence_col = F.col(occurrence).cast("int") if occurrence else F.lit(0)
        keys = df.select(
            F.col(key or self.key).alias("key"), occurrence_col.alias("occurrence")
        ).distinct()
        key_schema = f"{_key_column_ddl(keys)}, occurrence int"
        by_file = _group_by_index_file(keys, len(self.index_files))
        locations = by_file.applyInArrow(
            lambda group: broadcast_store.value._find_places(group),
            f"{key_schema}, {_LOCATION_SCHEMA}",
        )
        by_range = locations.groupBy(
            "shard", F.floor(F.col("offset") / TOKENS_PER_READ)
        )
        schema = f"{key_schema}, start bigint, n_tokens bigint, ids {'binary' if packed_as else 'array<int>'}"
        documents = by_range.applyInArrow(
            lambda group: broadcast_store.value._read_stretch(group, packed_as), schema
        )
        return documents.withColumnRenamed("key", self.key)

    def _find_places(self, keys: pa.Table) -> pa.Table:
        slots, is_found = np.zeros(len(keys), SLOT_DTYPE), np.zeros(len(keys), bool)
        if file_name := self.index_files[keys["index_file"][0].as_py()]:
            with _open(f"{self.folder}/{file_name}") as index:
                hashes = keys["fingerprint"].to_numpy(), keys["locator"].to_numpy()
                slots, is_found = token_index.find_all(index.read(), *hashes)
        locations = {"shard": slots["shard"].copy()} | {
            field: slots[field].astype(np.int64) for field in SLOT_DTYPE.names[2:]
        }
        return pa.table(
            {"key": keys["key"], "occurrence": keys["occurrence"], **locations}
        ).filter(is_found)

    def _read_stretch(self, locations: pa.Table, packed_as: str | None) -> pa.Table:
        locations = locations.sort_by("offset")
        shard = locations["shard"][0].as_py()
        offsets = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        output_offsets = lengths_to_offsets(lengths)
        # Coalesce contiguous documents into a single read.
        run_indices = np.flatnonzero(run_starts(offsets - output_offsets[:-1]))
        ids = self._read_ids(
            shard, offsets[run_indices], np.add.reduceat(lengths, run_indices)
        ).astype(packed_as or np.int32)
        ids_array = (
            binary_array(ids, output_offsets * ids.itemsize).cast(pa.binary())
            if packed_as
            else list_array(ids, output_offsets)
        )
        token_columns = {
            "start": self.starts[shard] + offsets,
            "n_tokens": lengths,
            "ids": ids_array,
        }
        return pa.table(
            {
                "key": locations["key"],
                "occurrence": locations["occurrence"],
                **token_columns,
            }
        )

    def _read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        with _open(f"{self.folder}/{self.shards[shard]}") as file:
            spans = zip(map(int, lengths), map(int, offsets), strict=True)
            content = b"".join(
                file.read_at(length * self.id_bytes, offset * self.id_bytes)
                for length, offset in spans
            )
        if len(content) != sum(map(int, lengths)) * self.id_bytes:
            raise OSError(f"{self.shards[shard]} is shorter than its index says")
        return np.frombuffer(content, f"<u{self.id_bytes}")


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    key: str = "doc_id",
    text: str = "text",
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> TokenStore:
    """Tokenize each text in full and write a new store. Texts are shuffled once, to range-partition them by key.

    Keys are integers or strings; null keys are allowed and sort last. A null or empty text is stored as just the end
    token. Rows with duplicate keys are all stored as occurrences 0, 1, ... in an order determined by their text, and a
    hot key can span several tasks. Other columns are ignored, and empty input produces an empty store. Shards roll
    over at a document boundary shortly after reaching ``tokens_per_shard``.
    """
    spark = docs.sparkSession
    folder = storage.full_uri(spark, folder)
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    texts = _sort_by_key(
        docs.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
    )
    write_partition = partial(
        _write_shards, folder, spark.sparkContext.broadcast(encoder), tokens_per_shard
    )
    schema = f"{_key_column_ddl(texts)}, file string, row bigint, offset bigint, n_tokens bigint"
    locations = storage.materialize(texts.mapInArrow(write_partition, schema), "places")

    shards = sorted(
        locations.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
        .collect()
    )
    _number_occurrences(locations, shards).write.parquet(f"{folder}/keys")
    shard_offsets = lengths_to_offsets([shard.tokens for shard in shards]).tolist()
    file_count = max(
        math.ceil(sum(shard.rows for shard in shards) / KEYS_PER_INDEX_FILE),
        len(shards),
        1,
    )
    index_files = _write_index(folder, spark.read.parquet(f"{folder}/keys"), file_count)
    store = TokenStore(
        folder,
        key,
        encoder.id_bytes,
        [shard.file for shard in shards],
        shard_offsets,
        index_files,
    )
    storage.create_file_atomically(
        spark, f"{folder}/manifest.json", json.dumps(asdict(store))
    )
    return store


def _sort_by_key(texts: DataFrame) -> DataFrame:
    """Sort without sampling full texts. The input partition ID breaks final ties so identical rows can span tasks."""
    tiebreakers = {
        "opening": F.left("text", F.lit(SORT_PREFIX_LENGTH)),
        "text_hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    return (
        texts.withColumns(tiebreakers)
        .orderBy(F.asc_nulls_last("key"), *tiebreakers)
        .drop(*tiebreakers)
    )


def _write_shards(
    folder: str,
    encoder: Broadcast[DocumentEncoder],
    tokens_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to shards and yield their locations. File names sort in key order."""
    partition_id = TaskContext.get().partitionId()
    shard_count = 0
    tokens_written = tokens_per_shard
    with ExitStack() as stack:
        for docs in (
            batch[text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"])
        ):
            if tokens_written >= tokens_per_shard:
                stack.close()
                file_name = f"shards/{partition_id:07d}-{shard_count:05d}-{uuid.uuid4().hex}.ids"
                shard = stack.enter_context(
                    _open_output_stream(f"{folder}/{file_name}")
                )
                shard_count, rows_written, tokens_written = shard_count + 1, 0, 0
            ids, offsets = encoder.value.encode(docs["text"])
            shard.write(ids.tobytes())
            locations = {
                "row": rows_written + np.arange(len(docs)),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            rows_written, tokens_written = rows_written + len(
                docs
            ), tokens_written + len(ids)
            yield pa.record_batch(
                {
                    "key": docs["key"],
                    "file": pa.repeat(file_name, len(docs)),
                    **locations,
                }
            )


def _number_occurrences(locations: DataFrame, shards: list[Row]) -> DataFrame:
    """Number each key's occurrences. Its rows are contiguous, so the number is the offset from its first row."""
    row_offsets = lengths_to_offsets([shard.rows for shard in shards]).tolist()
    shard_records = [
        (shard.file, shard_id, row_offsets[shard_id])
        for shard_id, shard in enumerate(shards)
    ]
    shard_lookup = create_local_dataframe(
        locations.sparkSession,
        shard_records,
        "file string, shard int, rows_before bigint",
    )
    # Wrap the key in a struct to make the join null-safe.
    derived_columns = {
        "row": F.col("rows_before") + F.col("row"),
        "boxed_key": F.struct("key"),
    }
    numbered_rows = skew_join(locations, shard_lookup, ["file"], "inner").withColumns(
        derived_columns
    )
    row_ranges = numbered_rows.groupBy("boxed_key").agg(
        F.min("row").alias("first_row"), F.max("row").alias("last_row")
    )
    duplicate_keys = storage.materialize(
        row_ranges.filter("first_row < last_row"), "repeated-keys"
    )
    occurrence = (
        (F.col("row") - F.coalesce("first_row", "row")).cast("int").alias("occurrence")
    )
    return skew_join(numbered_rows, duplicate_keys, ["boxed_key"]).select(
        "key", occurrence, "shard", "offset", "n_tokens"
    )


def _write_index(folder: str, keys: DataFrame, file_count: int) -> list[str | None]:
    def write_file(group: pa.Table) -> pa.Table:
        slots = np.zeros(len(group), SLOT_DTYPE)
        for field in SLOT_DTYPE.names:
            slots[field] = group[field].to_numpy()
        file_id = group["index_file"][0].as_py()
        file_name = f"index/{file_id:07d}-{uuid.uuid4().hex}.mph"
        with _open_output_stream(f"{folder}/{file_name}") as file:
            file.write(token_index.build(group["locator"].to_numpy(), slots))
        return pa.table({"number": [file_id], "name": [file_name]})

    file_names = dict(
        _group_by_index_file(keys, file_count)
        .applyInArrow(write_file, "number bigint, name string")
        .collect()
    )
    return [file_names.get(file_id) for file_id in range(file_count)]


def _group_by_index_file(keys: DataFrame, file_count: int) -> GroupedData:
    def hash_keys(key: pa.Array, occurrence: pa.Array) -> pa.Array:
        hashes = token_index.hash_keys(key.to_pylist(), occurrence.to_pylist())
        return pa.StructArray.from_arrays(hashes, ["fingerprint", "locator"])

    hashed_keys = with_struct_fields(
        keys,
        F.arrow_udf(hash_keys, "fingerprint bigint, locator bigint")(
            "key", "occurrence"
        ),
    )
    return hashed_keys.withColumn(
        "index_file", F.pmod("fingerprint", F.lit(file_count))
    ).groupBy("index_file")


def _key_column_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _uses_default_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer's only preprocessing step is splitting on ``chunks.SPLIT_PATTERN``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or definition["model"].get("dropout")
    )
    return (
        is_byte_level
        and not alters_text
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path. Spark URIs are unescaped and use Hadoop's ``s3a`` scheme for S3."""
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(re.sub(r"\As3a:", "s3:", uri), safe="/:@")
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)
