import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mirrorhouse.llm import graphs, queries, queries_sql
from mirrorhouse.llm.minhash import MinHash
from mirrorhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    run_sql,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, length=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        merged_roots = {roots[src], roots[dst]}
        roots = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in roots.items()
        }
    return roots


def brute_force_near_duplicates(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(
        [key for key, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (key, len(shingle_sets[key]), root, key == root) for key, root in roots.items()
    ]


def mutate_words(rng, words, num_edits):
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.randrange(3)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def test_lsh_bands_and_estimate_cutoff_limit_false_negatives_at_threshold():
    for minhash in (
        MinHash(),
        MinHash(3, 0.85),
        MinHash(threshold=0.5, bits=1),
        MinHash(threshold=1),
    ):
        assert minhash.band_miss_rate(minhash.band_rows) <= 1e-5
        assert minhash.threshold - 0.3 < minhash.least_estimate <= minhash.threshold
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.01)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    word_ranges = range(200), range(200 - shared, 400 - shared)
    texts = [
        " ".join(f"{pair}x{word_id}" for word_id in word_range)
        for pair in range(60)
        for word_range in word_ranges
    ]
    packed = minhash.sketch(pa.array(texts)).field("signature")
    signatures = minhash.unpack(packed)
    estimates = [
        minhash.estimate(signatures[index], signatures[[index + 1]])
        for index in range(0, 120, 2)
    ]
    assert len(packed[0].as_py()) == 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.025)


@pytest.mark.parametrize("block_size", [7, 2048])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_size):
    rng = random.Random(0)
    original = random_words(1, 100)
    main_cluster = [mutate_words(rng, original, rng.randrange(5)) for _ in range(90)]
    nearby_cluster = [
        mutate_words(rng, [*original[:82], *random_words(2, 18)], rng.randrange(2))
        for _ in range(20)
    ]
    chain = [random_words(3, 300)[start : start + 100] for start in range(0, 200, 8)]
    near_threshold = [
        random_words(4, 104),
        random_words(4, 84),
        random_words(5, 104),
        random_words(5, 83),
    ]
    texts = (
        [
            " ".join(words)
            for words in main_cluster + nearby_cluster + chain + near_threshold
        ]
        + EDGE_CASE_TEXTS
        + ["A", "É", "é"]
    )
    rng.shuffle(texts)
    assert sorted(
        group_near_duplicates(documents(spark, texts), block_size=block_size).collect()
    ) == brute_force_near_duplicates(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark, no_broadcasts):
    long_text = " ".join(random_words(6, 400_000))
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (2, None),
        (3, None),
        (None, "alone"),
        (1, "other"),
    ]
    rows += [(5, long_text), (4, f"{long_text} more")]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id int, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [rows[0], *rows[3:7], rows[8]]
    )


def test_dropping_few_duplicates_does_not_shuffle_retained_rows(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, ["one text", "another", "ONE  text", None, None])
    )
    assert not re.search(r"\bExchange", get_executed_plan(deduped_df))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 3, 4]


def test_retained_rows_bypass_join_when_duplicate_list_is_too_large_to_broadcast(
    spark, large_batches
):
    docs_df = documents(spark, [*(f"text {index % 300}" for index in range(400)), None])
    deduped_df = drop_near_duplicates(docs_df)
    assert "Union" in get_executed_plan(
        deduped_df
    ) and "BroadcastHashJoin" in get_executed_plan(deduped_df)
    assert to_multiset(deduped_df) == to_multiset(
        docs_df.filter("doc_id < 300 OR text IS NULL")
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_skips_blockwise_comparison_when_all_members_match_group_leader(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(block):
        def match_all(index, candidates):
            comparisons.add(len(candidates))
            return candidates

        return match_all

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "1 AS weight", "id % 7 AS centrality"
    )
    assert (
        graphs.connect_within_groups(
            members_df, build_matcher, block_weight=100
        ).count()
        == comparisons.value
        == 4999
    )


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    nodes = random.Random(7).sample(range(400), 400)
    edges = [
        *zip(nodes[:200], nodes[1:201], strict=True),
        *((nodes[201], leaf) for leaf in nodes[202:]),
        (900, 900),
    ]
    components_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        find_connected_components(nodes, edges[:-1]).items()
    )


def test_corpus_groups_match_sql_reference(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert sorted(queries.near_duplicate_groups(spark, corpus_dir).collect()) == sorted(
        expected
    )
