import re

import pytest

from mirrorhouse.llm import licenses, queries
from mirrorhouse.llm.license_templates import LicenseTemplate, common_templates
from mirrorhouse.llm.licenses import ScanConfig, scan_licenses
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_words,
    read_table,
)
from tests.support import get_executed_plan


def embed_in_random_text(notice, word_offset):
    return " ".join(
        [
            *random_words(word_offset, word_offset),
            notice,
            *random_words(0, word_offset % 3),
        ]
    )


def test_lsh_uses_minimum_bands_for_target_recall():
    for config in (
        ScanConfig(),
        ScanConfig(window=8, piece=3, band_rows=1, recall=0.99),
    ):
        collision_prob = (config.piece / config.window) ** config.band_rows
        assert (
            1 - (1 - collision_prob) ** config.bands
            >= config.recall
            > 1 - (1 - collision_prob) ** (config.bands - 1)
        )


def test_each_template_matches_only_its_license_at_correct_offset(spark):
    cases = [
        (template, offset) for template in common_templates() for offset in (0, 7, 8)
    ]
    rows = collect_sorted(
        scan_licenses(
            documents(
                spark,
                [
                    embed_in_random_text(template.text, offset)
                    for template, offset in cases
                ],
            )
        )
    )
    assert [row.matches for row in rows] == [
        [(template.license, 1.0, offset)] for template, offset in cases
    ]


def test_containment_is_exact_and_distant_fragments_do_not_match(spark):
    words = random_words(5, 21)
    texts = [
        "* " + ",\n * ".join(words).upper(),
        " ".join([*words[:10], "other", *words[11:]]),
        " ".join([*words[:5], "two", "more", *words[5:]]),
        " ".join(words[4:]),
        " ".join(words[5:]),
        " ".join([*words[:11], *random_words(6, 50), *words[10:]]),
    ]
    rows = collect_sorted(
        scan_licenses(
            documents(spark, texts), [LicenseTemplate("Own", "Own", " ".join(words))]
        )
    )
    assert [[match.containment for match in row.matches] for row in rows] == [
        [1.0],
        [0.9],
        [0.95],
        [0.8],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_detects_notice_at_end_of_long_text(spark):
    dual_license = "GNU General Public License, version 2, or at your choice the GNU General Public License, version 3"
    long_text = embed_in_random_text("CC0 1.0 Universal", 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_license),
        (20, "All rights reserved"),
        (20, long_text),
    ]
    scanned_df = scan_licenses(
        create_local_dataframe(spark, rows, "doc_id int, text string")
    )
    expected = {
        None: ["GPL-2.0", "GPL-3.0"],
        20: ["CC0-1.0", "LicenseRef-All-Rights-Reserved"],
    }
    assert {row.doc_id: row.licenses for row in scanned_df.collect()} == {
        key: [] for key, _ in rows
    } | expected
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_templates_outside_size_limits(spark, monkeypatch):
    with pytest.raises(ValueError, match="shorter than a piece"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("MIT", "MIT", "MIT License")]
        )
    monkeypatch.setattr(licenses, "MOST_TEMPLATE_CHARACTERS", 10)
    with pytest.raises(ValueError, match="more than 10 characters"):
        scan_licenses(documents(spark, []))


def test_corpus_scan_avoids_python_udfs_and_matches_substring_search(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT License",
    }
    phrases["LicenseRef-All-Rights-Reserved"] = "All rights reserved"
    scanned_df = queries.license_scan(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )
    docs = read_table(corpus_dir, "documents")
    expected = {
        doc["doc_id"]: sorted(name for name in phrases if phrases[name] in doc["text"])
        for doc in docs
    }
    assert {row.doc_id: row.licenses for row in scanned_df.collect()} == expected
