"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

import random

import numpy as np
import pytest

from mirrorhouse.llm import corpus, ordinal, queries
from mirrorhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, random_words

WORDS = random_words(0, 300)
INSULTS_BY_GRADE = {
    0: [],
    1: ["dullard"],
    2: ["dullard", "blockhead"],
    3: ["dullard", "blockhead", "scoundrel"],
}


def generate_graded_text(rng, grade, length=100):
    words = rng.choices(WORDS, k=length) + INSULTS_BY_GRADE[grade] * (length // 50)
    return " ".join(rng.sample(words, len(words)))


def fit_model(spark, rows, **options):
    docs = create_local_dataframe(spark, rows, "doc_id string, text string, grade int")
    return fit_toxicity(docs, docs, **options)


def verdicts(spark, model, texts):
    return [
        row.is_toxic
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(key, key % 4) for key in range(400)] + [
        (None, 3),
        (0, None),
        (1, 0),
        (400, 3),
        (999, 3),
    ]
    docs = documents(
        spark, [*(generate_graded_text(rng, key % 4) for key in range(400)), None]
    )
    return fit_toxicity(
        docs,
        create_local_dataframe(spark, labels, "doc_id int, grade int"),
        max_examples=300,
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 3))
    weights = [1.5, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = 10 * np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=20_000)
    )
    features = ordinal.SparseRows(
        *np.indices(values.shape).reshape(2, -1), values.ravel(), values.shape
    )
    fitted = ordinal.fit(features, grades, penalty=0)
    assert fitted.grades.tolist() == [0, 10, 20, 30]
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        weights + thresholds, abs=0.08
    )
    assert fitted.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_predicts_grades_for_unseen_texts_regardless_of_length_and_case(spark, model):
    rng = random.Random(2)
    texts = [
        generate_graded_text(rng, key % 4, 100 if key < 40 else 400_000)
        .upper()
        .replace(" ", "! ")
        for key in range(44)
    ]
    rows = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.grade for row in rows] == [key % 4 for key in range(44)]
    assert [row.severity for row in rows] == pytest.approx(
        [row.grade for row in rows], abs=0.3
    )
    assert [row.is_toxic for row in rows] == [row.grade > 0 for row in rows]


def test_drop_toxic_preserves_edge_case_texts_and_columns(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "you dullard, you dullard"])
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(docs)[:-1]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("grades", "expected"), [([], 0), ([0, 0], 0), ([2, 2], 2)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, grades, expected):
    docs = documents(spark, ["one text", "another"])
    model = fit_toxicity(
        docs,
        create_local_dataframe(spark, list(enumerate(grades)), "doc_id int, grade int"),
        split_into=2,
    )
    assert {
        (row.grade, row.severity) for row in score_toxicity(docs, model).collect()
    } == {(expected, expected)}


def test_duplicates_of_long_toxic_document_count_as_one_training_example(spark):
    rng = random.Random(3)
    clean_text = " ".join(random_words("long", 3000))
    long_text = clean_text + " dullard" * 60
    rows = [(f"short {n}", generate_graded_text(rng, n % 2), n % 2) for n in range(60)]
    rows += [(f"exact {n}", long_text, 1) for n in range(100)] + [
        ("repeated", long_text, 1)
    ] * 100
    rows += [(f"near {n}", f"{long_text} {WORDS[n]}", 1) for n in range(100)]
    rows += [
        ("only repeated", " ".join(random_words("other", 100)) + " dullard dullard", 1)
    ] * 100
    model = fit_model(spark, rows, max_examples=62)
    assert len(model.features) < 20
    assert verdicts(
        spark,
        model,
        [generate_graded_text(rng, 1), generate_graded_text(rng, 0), clean_text],
    ) == [True, False, False]


def test_scores_all_predictive_words_in_large_vocabulary(spark):
    rng = random.Random(4)
    common_words = random_words("common", 3000)
    examples = [
        (" ".join(rng.sample(common_words, len(common_words))), 1) for _ in range(20)
    ]
    examples += [
        (generate_graded_text(rng, grade), grade) for grade in [1] * 12 + [0] * 60
    ]
    model = fit_model(
        spark, [(str(n), text, grade) for n, (text, grade) in enumerate(examples)]
    )
    assert len(model.features) > 7000
    assert verdicts(
        spark, model, [generate_graded_text(rng, 1), generate_graded_text(rng, 0)]
    ) == [True, False]


def test_training_keeps_near_duplicates_with_different_grades(spark):
    rng = random.Random(5)
    *texts, unseen = (generate_graded_text(rng, 0) for _ in range(21))
    rows = [
        (f"{n} {grade}", text + " dullard" * grade, grade)
        for n, text in enumerate(texts)
        for grade in (0, 1)
    ]
    assert verdicts(spark, fit_model(spark, rows), [f"{unseen} dullard", unseen]) == [
        True,
        False,
    ]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs, labels = (
        corpus.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"), "toxic", split_into=2)
    held_out = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    positive_rates = dict(
        held_out.selectExpr("toxic", "int(is_toxic) AS flagged")
        .groupBy("toxic")
        .avg("flagged")
        .collect()
    )
    assert len(model.regression.thresholds) == 2
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.005


def test_every_document_is_graded(spark, small_dir):
    rows = collect_sorted(queries.toxicity_grades(spark, small_dir))
    assert [row.doc_id for row in rows] == [
        row.doc_id
        for row in collect_sorted(corpus.table(spark, small_dir, "documents"))
    ]
    assert {row.grade for row in rows} == {0, 1, 2}
