"""Test language identification. The sample sentences are synthetic."""

import math
import re
import zlib
from collections import Counter

import pytest

from skygap.llm import queries
from skygap.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.builders import frame, values
from tests.llm.corpus import documents, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The quick dog, and the other one.", "en"),
    ("With them there was nothing", "en"),
    ("Der schnelle Hund und die andere Katze", "de"),
    ("Быстрая собака и другая кошка", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "en"),
        ("", "xx"),
        ("123", "yy"),
        ("nobody labelled this", None),
    ]
    return train_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, EXAMPLES + invalid_rows).coalesce(2),
        bucket_bits=22,
    )


def count_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )


def predict_naive_bayes(text):
    counts_by_lang = {
        lang: sum(
            (count_ngrams(example) for example, label in EXAMPLES if label == lang),
            Counter(),
        )
        for _, lang in EXAMPLES
    }
    vocab = set().union(*counts_by_lang.values())
    scores = {}
    for lang, counts in counts_by_lang.items():
        smoothed_total = counts.total() + 0.1 * len(vocab)
        log_likelihood = sum(
            n * math.log((counts[ngram] + 0.1) / smoothed_total)
            for ngram, n in count_ngrams(text).items()
            if ngram in vocab
        )
        scores[lang] = math.exp(log_likelihood / 4) * sum(
            label == lang for _, label in EXAMPLES
        )
    return max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), rel=1e-4
    )


def test_scores_match_reference_naive_bayes(spark, model):
    texts = ["e", "der  the!", "UND 42 hand", "кошка", "n", "漢字"]
    result_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert values(result_df, "lang_pred", "score") == [
        predict_naive_bayes(text) for text in texts
    ]


def test_classifies_edge_case_rows_using_full_text(spark, model):
    mostly_german = "the other one " * 20_000 + "die andere Katze " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 _ ²!"),
        (None, "the other"),
        (4, "собака"),
        (4, "собака"),
        (5, mostly_german),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "Score", "lang_pred")
    actual = values(identify_languages(docs_df, model), "lang_pred", "score > 0")
    assert actual == [("und", False)] * 3 + [
        ("en", True),
        ("ru", True),
        ("ru", True),
        ("de", True),
    ]
    assert values(filter_by_language(docs_df, model)) == values(docs_df)[3:]
    assert values(filter_by_language(docs_df, model, languages=["ru"]), "doc_id") == [
        4,
        4,
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, [("same", "b"), ("same", "a")])
    )
    assert values(
        identify_languages(documents(spark, [(1, "same")]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_handles_empty_tables(spark, model):
    empty_model = train_language_model(frame(spark, LABELLED_TEXT_SCHEMA, []))
    assert values(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_holdout_accuracy_meets_threshold(spark, small_dir):
    labels = dict(
        values(queries.read_table(spark, small_dir, "documents"), "doc_id", "lang")
    )
    predictions = values(queries.document_languages(spark, small_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, _, _ in predictions
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, is_holdout, predicted, _ in predictions
        if is_holdout
    ]
    assert sum(correct) / len(correct) >= 0.98
