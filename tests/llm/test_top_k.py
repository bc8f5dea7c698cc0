import random

import numpy as np
import pytest

from mirrorhouse.llm import queries, queries_sql
from mirrorhouse.llm.top_k import SortedLists, _group_into_blocks, quantize, top_k
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import run_sql, add_conflicting_columns
from tests.support import get_executed_plan

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, row, strict=False)), key)
            for key, row in rows
            if key != query_id
        ]
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize(("width", "largest"), [(1, 2), (3, 1), (8, 100), (2, 2**30)])
def test_blocking_and_early_termination_match_brute_force_including_ties(
    spark, width, largest
):
    rng = random.Random(width)
    rows = [
        (key, [rng.randint(-largest, largest) for _ in range(width)])
        for key in rng.sample(range(-99, 999), 400)
    ]
    input_dfs = (
        create_local_dataframe(spark, side, VECTORS_SCHEMA)
        for side in (rows[:30], rows)
    )
    result_df = top_k(*input_dfs, 4, rows_per_block=150, queries_per_block=20)
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows[:30], rows, 4))
    assert "Join" not in get_executed_plan(result_df)


def test_score_bound_terminates_search_early():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        np.round(1000 * rng.normal(size=(count, 3))) for count in (5000, 50)
    )
    index = SortedLists(np.arange(5000), vectors)
    scores, _ = index.search(query_vectors, 5)
    assert (scores == -np.sort(-query_vectors @ vectors.T)[:, :5]).all()
    assert index.scored_pairs < 0.25 * 5000 * 50


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [nan, 1.0]),
        (7, [-infinity]),
        (None, [1.0]),
    ]
    embeddings = create_local_dataframe(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors = add_conflicting_columns(
        embeddings.withColumn("vector", quantize("embedding", 4))
    )
    quantized = [(0, [4, -2]), (1, [2]), (2, []), (3, [0, 4, 36]), (3, [0, 4, 36])]
    assert sorted(top_k(vectors, vectors, 9).collect()) == sorted(
        brute_force_top_k(quantized[:4], quantized, 9)
    )
    assert (
        top_k(vectors, vectors.limit(0), 1).collect()
        == top_k(vectors.limit(0), vectors, 1).collect()
        == []
    )


def test_duplicate_rows_are_distributed_across_blocks_and_ranked_separately(spark):
    df = spark.range(600, numPartitions=12).selectExpr(
        "if(id < 3, id, 3) AS key", "array(9 - key) AS vector"
    )
    assert (
        max(
            row["count"]
            for row in _group_into_blocks(df, "row_block", 20, "query_block", 1)
            .count()
            .collect()
        )
        < 200
    )
    result_df = top_k(df.filter("key = 0"), df, 4, key="key", rows_per_block=30)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 72),
        (0, 2, 2, 63),
        (0, 3, 3, 54),
        (0, 4, 3, 54),
    ]


def test_raises_when_scores_could_overflow(spark):
    vectors = create_local_dataframe(
        spark, [(0, [2**40]), (1, [2**40])], VECTORS_SCHEMA
    )
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_k(vectors, vectors, 1).collect()


def test_nearest_vectors_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.NEAREST_VECTORS_SQL)
    assert sorted(queries.nearest_vectors(spark, corpus_dir).collect()) == sorted(
        expected
    )
