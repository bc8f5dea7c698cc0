from collections import Counter

import pytest

import corpus_pipeline
from mirrorhouse.llm import corpus
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS, read_table, add_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import to_multiset


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Return the input rows and each stage's output for a corpus with edge-case rows and extra columns."""
    docs_df = corpus.table(spark, small_dir, "documents")
    edge_cases = [
        (1000 + index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [
        (None, "the-and-of-it-is-with-this-for-that-was " * 10_000, "en", None, 0),
        tuple(docs_df.first()),
    ]
    docs_df = add_conflicting_columns(
        docs_df.union(create_local_dataframe(spark, edge_cases, docs_df.schema))
    ).selectExpr("*", "'mine' AS size")
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_filters_drop_toxic_and_unidentified_documents_without_modifying_rows(
    results, small_dir
):
    assert (
        to_multiset(results["language_id"])
        < to_multiset(results["toxicity"])
        < to_multiset(results["input"])
    )
    retained_ids = {row.doc_id for row in results["language_id"]}
    outcome_counts = Counter(
        (label["toxic"], label["doc_id"] in retained_ids)
        for label in read_table(small_dir, "labels")
    )
    assert (
        outcome_counts[1, False] > outcome_counts[1, True]
        and outcome_counts[0, False] <= 1
    )
    assert not retained_ids & {1000, 1001, 1002}


def test_near_dedup_keeps_one_document_per_group(results):
    before = sorted(
        results["language_id"], key=lambda row: (row.doc_id is None, row.doc_id)
    )
    expected = [
        before[index]
        for index, _, _, is_retained in brute_force_near_duplicates(
            [row.text for row in before]
        )
        if is_retained
    ]
    assert len(expected) < len(before)
    assert to_multiset(results["near_dedup"]) == to_multiset(expected)


def test_source_mix_upsamples_and_downsamples_to_target_size(results):
    before = to_multiset(results["near_dedup"])
    after = to_multiset(results["source_mix"])
    assert {after[row] for row in before} == {0, 1, 2} and set(after) < set(before)
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows.elements()) for rows in (before, after)
    )
    max_doc_words = max(len(row[1].split()) for row in before)
    assert abs(words_after - 1.5 * words_before) <= max_doc_words / 2


def test_encodes_every_document_in_source_mix(results, tiktoken_ids):
    expected = [(row.doc_id, tiktoken_ids(row.text)) for row in results["source_mix"]]
    assert to_multiset(
        (row.doc_id, row.ids) for row in results["bpe_encoding"]
    ) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        corpus.table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "lang", "source", "n_tokens", "ids"],
        0,
    )
