"""Tests for candidate key discovery and record linkage of rows with unmatched keys."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from mirrorhouse.operators import key_discovery
from mirrorhouse.operators.key_discovery import find_minimal_keys
from mirrorhouse.operators.linkage import link_unmatched_rows, find_unmatched_rows
from mirrorhouse.queries import quality
from mirrorhouse.queries.campus import ADDRESS, Campus
from mirrorhouse.session import create_local_dataframe
from tests.support import to_multiset, run_sql


@pytest.mark.parametrize(
    ("count", "probe_rows"), [(1, 99), (2, 99), (12, 99), (40, 99), (40, 1), (40, 10)]
)
def test_minimal_keys_match_brute_force_search(spark, monkeypatch, count, probe_rows):
    monkeypatch.setattr(key_discovery, "PROBE_ROWS", probe_rows)
    rng, columns = random.Random(count), "abcdef"
    rows = [
        [
            rng.choice([None, *range(cardinality)])
            for cardinality in (1, 2, 4, 8, 30, 200)
        ]
        for _ in range(count)
    ]
    column_sets = [
        set(indices) for width in (1, 2, 3) for indices in combinations(range(6), width)
    ]
    unique_keys = [
        indices
        for indices in column_sets
        if len({tuple(row[n] for n in indices) for row in rows}) == count
    ]
    expected = [
        (
            ",".join(columns[n] for n in sorted(key)),
            len(key),
            sum(any(row[n] is None for n in key) for row in rows),
        )
        for key in unique_keys
        if not any(other < key for other in unique_keys)
    ]
    assert to_multiset(
        find_minimal_keys(
            create_local_dataframe(
                spark, rows, ", ".join(f"{name} int" for name in columns)
            ),
            3,
        )
    ) == to_multiset(expected)


def test_table_with_duplicate_rows_has_no_candidate_key(spark):
    assert (
        find_minimal_keys(
            create_local_dataframe(
                spark, [(1, None), (1, None), (2, 2)], "a int, b int"
            ),
            2,
        ).count()
        == 0
    )


def test_links_match_brute_force_pairwise_scoring(spark):
    rng = random.Random(7)
    weights = {"k": 3, "a": 2, "b": 2, "c": 1}
    schema = "k int, a int, b int, c int"

    def generate_row(key):
        return key, *(
            rng.choice([None, *range(cardinality)]) for cardinality in (8, 5, 2)
        )

    def score_pair(left, right):
        return sum(
            w
            for w, x, y in zip(weights.values(), left, right, strict=True)
            if x is not None and x == y
        )

    source = [generate_row(key) for key in range(30)]
    target = [generate_row(rng.choice([None, 1, 98, 99])) for _ in range(200)]
    expected = []
    for unmatched_row, row_count in to_multiset(
        row for row in target if row[0] != 1
    ).items():
        best_score = max(
            3, *(score_pair(unmatched_row, source_row) for source_row in source)
        )
        best_keys = [
            source_row[0]
            for source_row in source
            if score_pair(unmatched_row, source_row) == best_score
        ]
        status = ["unmatched", "linked", "ambiguous"][min(len(best_keys), 2)]
        expected.append(
            (
                *unmatched_row,
                row_count,
                status,
                best_keys[0] if status == "linked" else None,
            )
        )
    source_df = create_local_dataframe(spark, source, schema)
    links = link_unmatched_rows(
        source_df,
        find_unmatched_rows(
            source_df, create_local_dataframe(spark, target, schema), ["k"]
        ),
        ["k"],
        weights,
        3,
    )
    assert {link[5] for link in expected} == {"unmatched", "linked", "ambiguous"}
    assert to_multiset(links.drop("key_defect", "agreement")) == to_multiset(expected)


def test_links_corrupted_addresses_with_high_precision_and_recall(spark, data_root):
    # The corruption is synthetic. Every tenth row is withheld from the source, so it has no true match.
    rng = random.Random(8)
    rows = Campus(spark, str(data_root / "sf0.01")).source(ADDRESS).collect()
    corruptions = [
        ("null_key", lambda row: {rng.choice(ADDRESS.keys): None}),
        (
            "damaged_key",
            lambda row: {
                "person_id": rng.choice(
                    [row.person_id.lstrip("0"), row.person_id + " "]
                )
            },
        ),
        ("changed_key", lambda row: {"eff_date": row.eff_date + timedelta(hours=1)}),
    ]
    corrupted_rows = []
    for index, row in enumerate(rows):
        edit = rng.choice(
            [
                {},
                {"city": "Elsewhere"},
                {"postal": None},
                {"street": (row.street or "").upper()},
            ]
        )
        corrupted_rows.append(
            (
                row.asDict()
                | corruptions[index % 3][1](row)
                | edit
                | {"directions": str(index)}
            ).values()
        )
    source = create_local_dataframe(
        spark, [row for index, row in enumerate(rows) if index % 10], ADDRESS.schema
    )
    linkage_args = ADDRESS.keys, quality.ADDRESS_WEIGHTS, quality.ADDRESS_LINK_THRESHOLD

    links = link_unmatched_rows(
        source,
        create_local_dataframe(spark, corrupted_rows, ADDRESS.schema),
        *linkage_args,
    ).filter("status = 'linked'")

    predicted = {int(link.directions): link[-5:-1] for link in links.collect()}
    ground_truth = {
        n: (*(row[key] for key in ADDRESS.keys), corruptions[n % 3][0])
        for n, row in enumerate(rows)
        if n % 10
    }
    true_positives = len(predicted.items() & ground_truth.items())
    assert true_positives >= 0.995 * len(predicted)
    assert true_positives >= 0.99 * len(ground_truth)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_every_unmatched_address_is_reported(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    unmatched_sql = f"SELECT *, count(*) FROM wh_address ANTI JOIN src_address USING ({', '.join(ADDRESS.keys)}) GROUP BY ALL"
    reported_df = quality.match_rekeyed_rows(spark, data_dir).select(
        *ADDRESS.schema.names, "copies"
    )
    assert to_multiset(reported_df) == to_multiset(run_sql(data_dir, unmatched_sql)[1])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_repair_rekeys_best_match_for_each_unused_key(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    target_rows = Campus(spark, data_dir).copy(ADDRESS).collect()
    columns = ADDRESS.schema.names
    existing_keys = {tuple(row[key] for key in ADDRESS.keys) for row in target_rows}
    links = (
        quality.match_rekeyed_rows(spark, data_dir)
        .filter("status = 'linked'")
        .collect()
    )

    def rekey_row(link):
        return tuple(
            link[f"source_{name}" if name in ADDRESS.keys else name] for name in columns
        )

    best_matches = {}
    for link in sorted(
        links,
        key=lambda link: (
            link.agreement,
            [(v is not None, v) for v in rekey_row(link)],
        ),
    ):
        best_matches[tuple(link[f"source_{key}"] for key in ADDRESS.keys)] = rekey_row(
            link
        )
    linked_rows = {link[: len(columns)] for link in links}
    expected = [row for row in target_rows if row not in linked_rows] + [
        row for key, row in best_matches.items() if key not in existing_keys
    ]
    assert bool(linked_rows) == bool(target_rows)
    assert to_multiset(quality.repair_rekeyed_rows(spark, data_dir)) == to_multiset(
        expected
    )
