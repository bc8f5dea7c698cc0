import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorhouse.llm import bpe, perfect_hash, queries
from mirrorhouse.llm.arrays import mix64
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_words,
    read_table,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(ranks)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 30_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    for start in range(0, 5 * size, size):
        hashes = mix64(np.arange(start, start + size))
        assert sorted(
            perfect_hash.slot_indices(hashes, perfect_hash.find_pilots(hashes), size)
        ) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_rank_lookup_finds_all_known_tokens_without_false_positives(vocabulary, ranks):
    assert vocabulary.ranks_of(list(ranks)).tolist() == list(ranks.values())
    unknown_tokens = [token + b"\xff\xfe" for token in ranks]
    assert set(vocabulary.ranks_of([b"", *unknown_tokens])) == {bpe.NO_TOKEN}


def test_encoding_matches_tiktoken_for_short_whitespace_and_word_combinations(
    vocabulary, tiktoken_ids
):
    symbols = [" ", "\n", " ", " ", "\x85", "\x1c", "s", "'", "é", "”", "1"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(symbols, repeat=length)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1, max_size=4
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, tiktoken_ids, texts
):
    expected = [{"ids": tiktoken_ids(text), "decoded": text.encode()} for text in texts]
    assert vocabulary.round_trip(pa.array(texts)).to_pylist() == expected


def test_merges_ties_leftmost_first_and_finds_tokens_unreachable_by_merges():
    extra_tokens = [b"aa", b"ab", b"aaa", b"ba", b"abab", b"bbb"]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *extra_tokens]
        )
    }
    encode = tiktoken.Encoding(
        "tiny", pat_str=r"[^,]+|,", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    texts = [
        "".join(chars) for length in range(8) for chars in product("ab ", repeat=length)
    ]
    assert bpe.Vocabulary(ranks, r"[^,]+|,").encode(
        pa.array(texts)
    ).to_pylist() == list(map(encode, texts))


def test_full_chunk_cache_does_not_change_token_ids(ranks, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 10)
    vocabulary = bpe.Vocabulary(ranks)
    for text in (" ".join(random_words(seed % 2, 40)) for seed in range(4)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [tiktoken_ids(text)]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, tiktoken_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(random.Random(0).choices("abc", k=30_000)),
        " ".join(random_words(1, 999) * 400),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    assert "Exchange" not in get_executed_plan(decoded_df)
    expected = [
        (tiktoken_ids(text or ""), (text or "").encode(), "mine") for text in texts
    ]
    assert [
        (row.ids, row.decoded, row.key) for row in collect_sorted(decoded_df)
    ] == expected
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(
    spark, vocabulary, ranks
):
    id_lists = [None, [], [None], [-1], [len(ranks)], [ranks[b"a"], ranks[b"\xc3"]]]
    decoded_df = bpe.decode(
        create_local_dataframe(
            spark, list(enumerate(id_lists)), "doc_id int, ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in collect_sorted(decoded_df)] == [
        None,
        b"",
        None,
        None,
        None,
        b"a\xc3",
    ]


def test_corpus_digests_match_tiktoken(spark, small_dir, tiktoken_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (doc["doc_id"], doc["text"], tiktoken_ids(doc["text"]))
        for doc in read_table(small_dir, "documents")
    ]
    expected = [
        (key, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for key, text, ids in sorted(docs)
    ]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == expected
