import pytest

from mirrorhouse.operators import compare
from mirrorhouse.plans import drilldown
from mirrorhouse.session import create_local_dataframe
from tests.support import to_multiset

SCHEMA = "term string, id string, a string, b string"


def find_differing_ranges(spark, source, target):
    input_dfs = (
        create_local_dataframe(spark, rows, SCHEMA) for rows in (source, target)
    )
    return to_multiset(
        drilldown.find_mismatched_ranges(
            *input_dfs, "term", "id", step=1, longest=2, small_enough=4
        )
    )


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ([("x", None)], [(None, "x")]),
        ([("ab", "c")], [("a", "bc")]),
        ([("", "x")], [(None, "x")]),
        ([("x", "x")] * 2, [("y", "y")] * 2),
    ],
    ids=[
        "moved beside a null",
        "moved border",
        "empty for null",
        "pairs that would cancel out",
    ],
)
def test_detects_differences_that_collide_under_naive_checksums(spark, source, target):
    inputs = ([("T", "1", *values) for values in side] for side in (source, target))
    assert find_differing_ranges(spark, *inputs) == to_multiset(
        [("T", 0, "", len(source), len(target))]
    )


def test_drilldown_narrows_mismatch_to_smallest_range(spark):
    rows = [(None, f"{row_id:02d}", "a", "b") for row_id in range(21)]
    assert not find_differing_ranges(spark, rows, rows[::-1])
    assert find_differing_ranges(spark, rows, rows[1:-1]) == to_multiset(
        [(None, 2, "00", 1, 0), (None, 1, "2", 1, 0)]
    )


@pytest.mark.parametrize(
    ("lost", "expected"), [(-1, [10, 10]), (12345, [10, 10, 100, 100, 100, 99])]
)
def test_computes_subrange_checksums_only_for_mismatched_ranges(
    spark, monkeypatch, lost, expected
):
    def spy_range_checksums(*args):
        checksums = range_checksums(*args)
        checksum_counts.append(checksums.count())
        return checksums

    checksum_counts = []
    range_checksums = drilldown.range_checksums
    monkeypatch.setattr(drilldown, "range_checksums", spy_range_checksums)
    source = spark.range(100_000).selectExpr(
        "'T' AS term", "lpad(id, 5, '0') AS id", "id AS number"
    )
    target = source.filter(source.number != lost).withColumn(
        "number", source.number.cast("decimal(19,0)")
    )
    mismatches_df = drilldown.find_mismatched_ranges(
        source, target, "term", "id", 1, longest=5, small_enough=4, levels_per_round=2
    )
    assert (checksum_counts, [row.id_prefix for row in mismatches_df.collect()]) == (
        expected,
        [str(lost)] * (lost > 0),
    )


def test_text_mismatches_are_classified_by_first_matching_rule(spark):
    cases = {
        (" a ", "a"): "spaces",
        ("a\t", "a"): "truncated",
        ("Road", "ROAD"): "case",
        ("é", "É"): "other",
        ("007", "7"): "leading_zeros",
        ("中😀a", "??a"): "encoding",
        ("abc", ""): "truncated",
    }
    pairs_df = create_local_dataframe(spark, list(cases), "sent string, stored string")
    causes = pairs_df.select(
        compare.classify_text_mismatch(pairs_df.sent, pairs_df.stored)
    ).collect()
    assert [row[0] for row in causes] == list(cases.values())
