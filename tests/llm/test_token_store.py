import pickle
import zlib
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from tokenizers import Tokenizer

from mirrorhouse.llm import queries, token_index
from mirrorhouse.llm.token_store import DocumentEncoder, TokenStore, write_token_store
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_table,
    add_conflicting_columns,
)
from tests.support import settings

EOS_TOKEN_ID = 2


def build_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    return build_reference_encoder(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return DocumentEncoder(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(), EOS_TOKEN_ID
    )


def read_shard_token_ids(store_dir, store):
    return [
        token
        for name in store.shards
        for token in np.fromfile(store_dir / name, f"<u{store.id_bytes}").tolist()
    ]


def test_shards_contain_only_token_ids_in_key_order(
    spark, tmp_path, encoder, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, seed)) for seed in range(60)),
        "long text " * 250_000,
        "last",
    ]
    store_dir = tmp_path / "a store"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, texts).repartition(3),
            str(store_dir),
            encoder,
            tokens_per_shard=50,
        )
    store = TokenStore.open(str(store_dir))
    ids = list(map(expected_ids, texts))
    assert len(store.shards) > 8
    assert read_shard_token_ids(store_dir, store) == [
        token for tokens in ids for token in tokens
    ]
    assert [store.get(key).tolist() for key in range(len(texts))] == ids
    assert all(store.get(key) is None for key in [None, "x", *range(len(texts), 500)])
    entries = zip(
        range(len(ids)), accumulate(map(len, ids), initial=0), ids, strict=False
    )
    assert sorted(store.read(spark).collect()) == [
        (key, 0, start, len(tokens), tokens) for key, start, tokens in entries
    ]
    keys_df = create_local_dataframe(
        spark, [(3,), (3,), (5,), (999,), (None,)], "doc_id int"
    )
    assert {row.doc_id: row.ids for row in store.fetch(keys_df).collect()} == {
        3: ids[3],
        5: ids[5],
    }


def test_stores_all_rows_with_null_and_duplicate_keys(
    spark, tmp_path, encoder, expected_ids
):
    rows = [
        (None, "no key"),
        ("k", "b"),
        ("k", "a"),
        ("k", "a"),
        ("", None),
        ("None", "named"),
    ]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "url string, text string")
    )
    store = write_token_store(docs_df, str(tmp_path), encoder, key="url")
    stored_rows = [
        (row.url, row.occurrence, row.ids)
        for row in store.read(spark).sort("start").collect()
    ]
    expected = [
        ("", 0, ""),
        ("None", 0, "named"),
        ("k", 0, "a"),
        ("k", 1, "a"),
        ("k", 2, "b"),
        (None, 0, "no key"),
    ]
    assert stored_rows == [
        (key, occurrence, expected_ids(text)) for key, occurrence, text in expected
    ]
    assert store.get("k", 2).tolist() == expected_ids("b")
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), encoder, key="url")


@pytest.mark.parametrize("hot", [7, None])
def test_skewed_key_is_written_by_multiple_tasks(
    spark, tmp_path, encoder, expected_ids, no_broadcasts, hot
):
    key_expr = f"if(id % 6 = 0, id, {hot or 'NULL'}) AS doc_id"
    text_expr = "if(id % 6 < 3, string(id), 'the same') AS text"
    docs_df = spark.range(600, numPartitions=6).selectExpr(key_expr, text_expr)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_store(docs_df, str(tmp_path), encoder)
    assert max(np.diff(store.starts)) < store.starts[-1] / 4
    stored_rows = store.read(spark).sort("start").collect()
    sorted_df = docs_df.sort(docs_df.doc_id.asc_nulls_last(), "text")
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (key, expected_ids(text)) for key, text in sorted_df.collect()
    ]
    assert [row.occurrence for row in stored_rows if row.doc_id == hot] == list(
        range(500)
    )
    assert store.get(hot, 499).tolist() == expected_ids("the same")


def test_empty_input_creates_empty_store(spark, tmp_path, encoder):
    store = write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert (store.shards, store.get(0), store.read(spark).collect()) == ([], None, [])


def test_store_excludes_shard_from_failed_task_attempt(
    spark, tmp_path, encoder, expected_ids
):
    uint32_encoder = DocumentEncoder(encoder.definition, end_id=70_000)

    def encode(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("machine lost")
        return uint32_encoder.encode(texts)

    class FailOnceEncoder:
        id_bytes = uint32_encoder.id_bytes

        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(SimpleNamespace(encode=encode)),)

    store = write_token_store(
        documents(spark, ["one", "two"]), str(tmp_path), FailOnceEncoder()
    )
    assert (
        store.id_bytes,
        len(store.shards),
        len(list((tmp_path / "shards").iterdir())),
    ) == (4, 1, 2)
    assert read_shard_token_ids(tmp_path, store) == [
        expected_ids("one")[0],
        70_000,
        expected_ids("two")[0],
        70_000,
    ]


@pytest.mark.parametrize("size", [1, 20_000])
def test_key_lookup_reads_constant_bytes_regardless_of_index_size(size):
    fingerprints, locators = token_index.hash_keys(range(size), [0] * size)
    slots = np.zeros(size, token_index.SLOT_DTYPE)
    slots["fingerprint"], slots["offset"] = fingerprints, range(size)
    index_bytes = token_index.build(locators, slots)
    read_sizes = []

    def read_at(length, position):
        read_sizes.append(length)
        return index_bytes[position : position + length]

    assert (
        token_index.find_one(read_at, fingerprints[-1], locators[-1])["offset"]
        == size - 1
    )
    assert read_sizes == [8, 4, 24]


def test_text_is_not_chunked_for_normalizing_tokenizer(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ids, offsets = DocumentEncoder(path.read_text(), EOS_TOKEN_ID).encode(
        pa.array(texts)
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(build_reference_encoder(path), texts)
    )


def test_corpus_round_trips_with_correct_offsets_and_checksums(
    spark, small_dir, expected_ids
):
    docs = sorted(
        (doc["doc_id"], expected_ids(doc["text"]))
        for doc in read_table(small_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (key, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for key, ids in docs
    ]
    assert sorted(queries.token_shards(spark, small_dir).collect()) == expected
