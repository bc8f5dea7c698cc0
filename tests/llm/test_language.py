"""Language identification tests using synthetic languages, each built from a subset of the alphabet."""

import random
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mirrorhouse.llm import corpus, language, queries
from mirrorhouse.llm.language import (
    fit_language_model,
    identify_language,
    filter_identified,
    build_output_code,
)
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import collect_sorted, documents, random_words, read_table

ALPHABETS = {
    f"l{index:02d}": random.Random(index).sample(string.ascii_lowercase, 9)
    for index in range(12)
}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(lang, seed, num_words=40):
    return " ".join(random_words(f"{lang}{seed}", num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_language_text(lang, seed))
        for lang in ALPHABETS
        for seed in range(300 if lang == "l00" else 30)
    ]
    return fit_language_model(
        create_local_dataframe(
            spark,
            [*examples, (None, "no label"), ("mute", None), ("mute", "1")],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_output_code_has_large_hamming_distance_and_no_constant_bits(languages):
    code = build_output_code(languages)
    distances = (code[:, None] != code).sum(axis=2)[np.triu_indices(languages, 1)]
    assert distances.min() >= 0.3 * code.shape[1]
    assert (np.abs(code.sum(axis=0)) < languages).all()


def test_identifies_unseen_texts_despite_inverted_classifiers(model):
    labels = [lang for lang in ALPHABETS for _ in range(5)]
    texts = pa.array(
        [
            generate_language_text(lang, 1000 + index)
            for index, lang in enumerate(labels)
        ]
    )
    signs = np.where(np.arange(len(model.classifiers)) < 5, -1, 1)[:, None]
    for candidate in (model, replace(model, classifiers=model.classifiers * signs)):
        assert candidate.identify(texts).field("lang_pred").to_pylist() == labels
    assert model.loss_weights.sum(axis=1) == pytest.approx(1)


def test_classifies_long_text_without_truncation(spark, model):
    text = (
        generate_language_text("l01", 7, 2000)
        + f" {generate_language_text('l02', 7, 2000)}" * 200
    )
    (row,) = identify_language(documents(spark, [text]), model).collect()
    assert (row.lang_pred, row.ambiguous, row.score > 0.9) == ("l02", False, True)


def test_non_alphabetic_mixed_language_and_unknown_script_texts_are_ambiguous(
    spark, model
):
    mixed_text = f"{generate_language_text('l03', 8, 500)} {generate_language_text('l04', 8, 500)}"
    docs_df = documents(
        spark,
        [
            None,
            "",
            "12 !? ́",
            "чужие буквы совсем",
            mixed_text,
            *[generate_language_text("l05", 9)] * 2,
        ],
    )
    rows = collect_sorted(identify_language(docs_df, model))
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[4].lang_pred in ("l03", "l04")
    assert [row.ambiguous for row in rows] == [True] * 5 + [False] * 2
    assert (
        collect_sorted(filter_identified(docs_df, model)) == collect_sorted(docs_df)[5:]
    )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("names", "expected"),
    [([], ("und", 0)), (["x"], ("x", 1)), (["y", "x"], ("x", 0.5))],
)
def test_prediction_with_zero_one_or_tied_languages(spark, names, expected):
    model = fit_language_model(
        create_local_dataframe(
            spark, [(lang, "the same words") for lang in names], LABELLED_SCHEMA
        )
    )
    assert (
        identify_language(documents(spark, ["same"]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_sample_is_bounded_keeps_all_rare_language_examples_and_ignores_duplicates(
    spark,
):
    common = [("l00", generate_language_text("l00", seed, 5)) for seed in range(3000)]
    rare = [("l01", generate_language_text("l01", seed, 5)) for seed in range(3)]
    sample, sample_from_duplicates = (
        sorted(
            language._sample_examples(
                create_local_dataframe(spark, rows, LABELLED_SCHEMA), 200
            ).collect()
        )
        for rows in (common + rare, rare * 2000 + common[::-1] + common[:1] * 3000)
    )
    assert sample == sample_from_duplicates
    assert sample[-3:] == sorted(rare) and len(sample) == pytest.approx(203, rel=0.25)


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            create_local_dataframe(
                spark, [(lang, "words") for lang in "xyz"], LABELLED_SCHEMA
            )
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_df = corpus.table(spark, corpus_dir, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(corpus.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {doc["doc_id"]: doc["lang"] for doc in read_table(corpus_dir, "documents")}
    rows = queries.language_labels(spark, str(tmp_path)).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01
