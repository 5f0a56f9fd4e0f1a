"""Test ordinal regression and toxicity scoring. The toxic words are harmless placeholders."""

from random import Random

import numpy as np
import pytest

from skygap.llm import queries
from skygap.llm.support.arrays import SparseRows
from skygap.llm.toxicity import collect_examples, score_toxicity
from skygap.llm.toxicity.ordinal import fit_ordinal
from tests.builders import frame, values
from tests.llm.corpus import documents, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = {0: "", 1: "grumble", 2: "snarkish", 5: "Vilewordy"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    grades = [rng.choice([0, 0, 0, *TOXIC_WORDS]) for _ in range(600)]
    docs = [
        (doc_id, f"{prose(rng, 30)} {TOXIC_WORDS[grade]}!")
        for doc_id, grade in enumerate(grades)
    ]
    labels = [*enumerate(grades), (None, 1), (0, None), (1, 0), (9999, 7)]
    docs = with_conflicting_columns(
        documents(spark, docs + docs[:5] + [(None, "x"), (700, None)]), "grade", "bag"
    )
    return collect_examples(docs, frame(spark, LABEL_SCHEMA, labels)).fit()


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((40_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_model = fit_ordinal(
        SparseRows.counting(*np.nonzero(features), len(features), 2), 4, grades
    )
    assert [*fitted_model.weights, *fitted_model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_predicts_all_severity_grades_for_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "Grumble."),
        *[(3, "snarkish")] * 2,
        (4, "fine " * 400_000 + "vilewordy"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic"), model
    )
    expected_grades = [0, 0, 1, 2, 2, 5]
    assert values(scored_df, "severity_grade", "toxic") == [
        (grade, grade > 0) for grade in expected_grades
    ]
    assert values(scored_df, "expected_severity") == pytest.approx(
        expected_grades, abs=0.1
    )


def test_generalizes_to_unseen_word_forms(spark, model):
    assert values(
        score_toxicity(documents(spark, [(1, "vilewordiness")]), model), "toxic"
    ) == [True]


@pytest.mark.parametrize("options", [{}, {"min_evidence": 1000.0}])
def test_learns_toxic_word_from_few_labels(spark, options):
    rng = Random(2)
    labels = [(doc_id, int(doc_id < 4)) for doc_id in range(24)]
    train_df = documents(
        spark,
        [
            (doc_id, f"{prose(rng, 30)} {TOXIC_WORDS[grade]}")
            for doc_id, grade in labels
        ],
    )
    fitted_model = collect_examples(
        train_df, frame(spark, LABEL_SCHEMA, labels), **options
    ).fit()
    test_df = documents(spark, [(1, f"{prose(rng, 30)} grumble"), (2, prose(rng, 30))])
    assert values(score_toxicity(test_df, fitted_model), "toxic") == [True, False]


def test_handles_empty_tables(spark, model):
    empty_model = (
        collect_examples(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
        .graded_by_intensity()
        .fit()
    )
    assert values(score_toxicity(documents(spark, [(1, "grumble")]), empty_model)) == [
        (1, "grumble", 0, 0, 0, False)
    ]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_query_scores_every_document(spark, small_dir):
    scores = values(
        queries.toxicity_scores(spark, small_dir), "doc_id", "expected_severity"
    )
    assert sorted(dict(scores)) == sorted(
        values(queries.read_table(spark, small_dir, "documents"), "doc_id")
    )
    assert {round(severity) for _, severity in scores} == {0, 1, 2, 3}


def test_holdout_precision_and_recall_meet_thresholds(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = (
        collect_examples(docs_df, labels_df.filter(~queries.is_holdout()))
        .graded_by_intensity()
        .fit()
    )
    assert len(fitted_model.grades) > 2 and all(
        np.diff(fitted_model.ordinal.thresholds) > 0
    )
    holdout_df = docs_df.join(
        labels_df.filter(queries.is_holdout()).selectExpr(
            "doc_id", "toxic = 1 AS truth"
        ),
        "doc_id",
    )
    y_pred, y_true = np.array(
        values(score_toxicity(holdout_df, fitted_model), "toxic", "truth")
    ).T
    assert y_true[y_pred].mean() >= 0.9 and y_pred[y_true].mean() >= 0.7
