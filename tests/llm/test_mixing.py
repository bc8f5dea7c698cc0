import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorhouse.llm import mixing, queries, queries_sql
from mirrorhouse.llm.words import word_count
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    collect_sorted,
    documents,
    run_sql,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, settings

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def random_documents(count):
    rng = random.Random(3)
    return [
        (key, rng.choice(["a", "a", "b", None]), int(rng.lognormvariate(5, 1.2)))
        for key in range(count)
    ]


def compute_totals(rows, weight_col):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size * row[weight_col]
    return totals


def scaled(sizes):
    return {"a": 0.2 * sizes["a"], "b": 1.97 * sizes["b"], None: sizes[None]}


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 45, "c": 500, "d": 500, "e": 9}
    weights = {"a": 5, "b": 2, "c": 2, "d": 1}
    assert mixing.allocate_budget(sizes, weights, 260, 2) == {
        "a": 20,
        "b": 90,
        "c": 100,
        "d": 50,
        "e": 0,
    }
    assert mixing.allocate_budget(sizes, weights, 9999, 1) == sizes | {"e": 0}


def test_sampling_rates_are_capped_exponential_tilts_that_meet_targets(spark):
    docs_df = create_local_dataframe(spark, random_documents(3000), SIZED_DOCS_SCHEMA)
    rows = collect_sorted(mixing.balance_sources(docs_df, scaled))
    targets = {row.source: row.target for row in rows}
    assert compute_totals(rows, "rate") == pytest.approx(targets, rel=1e-5)
    assert compute_totals(rows, "copies") == pytest.approx(targets, rel=2e-3)
    # These are the optimality conditions of the convex problem, so no other rates have a lower relative entropy.
    tilts = {
        row.source: math.log(row.rate) / row.size
        for row in rows
        if row.size and 0.1 < row.rate < 2
    }
    assert tilts["a"] < 0 == tilts[None] < tilts["b"]
    assert [row.rate for row in rows] == pytest.approx(
        [min(2, math.exp(tilts[r.source] * r.size)) for r in rows]
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert [
        row.copies
        for row in collect_sorted(
            mixing.balance_sources(docs_df.repartition(5), scaled)
        )
    ] == [row.copies for row in rows]


def test_sampling_rate_is_uniform_per_source_without_length_weighting(spark):
    rows = mixing.balance_sources(
        create_local_dataframe(spark, random_documents(300), SIZED_DOCS_SCHEMA),
        scaled,
        by_length=False,
    ).collect()
    assert {(row.source, round(row.rate, 4)) for row in rows if row.size} == {
        ("a", 0.2),
        ("b", 1.97),
        (None, 1),
    }


def test_short_documents_offset_rounding_error_of_long_documents():
    sizes = np.array([10, 20, 30, 40, 1000])

    def get_extra_copies(fraction):
        """Return rounding thresholds, which equal extra copy counts given one step and one size class per document."""
        return mixing.choose_rounding_thresholds(sizes[:, None], fraction * sizes)

    assert get_extra_copies(0.05)[-1] == 0
    assert abs(sizes @ get_extra_copies(0.05) - 55) <= 5
    assert abs(sizes @ (1 + get_extra_copies(0.95)) - 2145) <= 5


def test_rounding_is_unbiased_and_avoids_shuffle(spark):
    mix_df = mixing.balance_sources(
        create_local_dataframe(spark, random_documents(20_000), SIZED_DOCS_SCHEMA),
        scaled,
    )
    assert not re.search(r"\bExchange|Python|Arrow", get_executed_plan(mix_df))
    rate_bins_df = mix_df.groupBy(F.floor(F.col("rate") * 10)).agg(
        F.count("*"), F.avg(F.col("copies") - F.col("rate"))
    )
    assert all(
        abs(bias) < 2 / math.sqrt(count) for _, count, bias in rate_bins_df.collect()
    )


def test_meets_target_despite_heavily_duplicated_row(spark):
    rows = [(key, "a", size) for key, _, size in random_documents(2000)] + [
        (None, "a", 150)
    ] * 1000
    mix_rows = mixing.balance_sources(
        create_local_dataframe(spark, rows, SIZED_DOCS_SCHEMA),
        lambda sizes: {"a": 1.4 * sizes["a"]},
    ).collect()
    assert len({row.copies for row in mix_rows if row.doc_id is None}) == 1
    assert compute_totals(mix_rows, "copies")["a"] == pytest.approx(
        mix_rows[0].target, rel=2e-3
    )


def test_handles_edge_case_rows_and_unreachable_targets(spark):
    rows = [
        (1, "all", 5),
        (1, "all", 5),
        (None, "all", 10**9),
        (2, "all", None),
        (3, "none", 7),
        (4, "none", -1),
    ]
    mix_df = mixing.balance_sources(
        add_conflicting_columns(create_local_dataframe(spark, rows, SIZED_DOCS_SCHEMA)),
        {"all": 1e12, "absent": 5},
        max_copies=3,
    )
    copies = Counter(
        (row.doc_id, row.plan) for row in mixing.explode_copies(mix_df).collect()
    )
    assert copies == {(1, "mine"): 6, (None, "mine"): 3, (2, "mine"): 1}
    assert (
        mixing.balance_sources(
            create_local_dataframe(spark, [], SIZED_DOCS_SCHEMA), {"a": 1}
        ).collect()
        == []
    )


def test_source_with_equal_sized_documents_avoids_partition_skew(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "10 AS size"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mix_df = mixing.balance_sources(docs_df, {"hot": 130_000})
        partition_stats = (
            mix_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("copies"))
            .collect()
        )
    assert max(count for _, count, _ in partition_stats) < 6000
    assert sum(copies for *_, copies in partition_stats) == pytest.approx(
        13_000, rel=2e-3
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        mixing.balance_sources(
            create_local_dataframe(spark, random_documents(30), SIZED_DOCS_SCHEMA), {}
        )


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs_df = documents(spark, [None, "", " a\x0bb c\x1cd ", "x " * 500_000])
    assert [
        row.size
        for row in collect_sorted(docs_df.withColumn("size", word_count("text")))
    ] == [0, 0, 2, 500_000]


def test_corpus_mix_targets_match_sql_and_are_met_within_tolerance(spark, corpus_dir):
    rows = collect_sorted(queries.source_mix(spark, corpus_dir))
    assert np.allclose(
        [row[:4] for row in rows],
        sorted(run_sql(corpus_dir, queries_sql.SIZES_AND_TARGETS_SQL)),
    )
    assert compute_totals(rows, "copies") == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.01
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
