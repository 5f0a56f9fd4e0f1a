"""Test the corpus pipeline on synthetic documents."""

from random import Random

import corpus_pipeline
from tests.builders import frame, values
from tests.llm.corpus import prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (doc_id, prose(rng, 120), "en", "small" if doc_id < 20 else "large", None)
        for doc_id in range(200)
    ]
    clean_rows += [
        (200, prose(rng, 50), None, None, 0),
        (201, prose(rng, 30_000), "en", "large", 0),
    ]
    non_alpha_rows = [
        (300, None, "en", "large", 0),
        (301, "", None, None, 0),
        (None, "12 34", "en", "large", 5),
    ]
    exact_dups = [
        clean_rows[0],
        (310, clean_rows[1][1].replace(" ", "\n"), "en", "large", 0),
    ]
    near_dups = [(320, clean_rows[2][1] + " more", "en", "large", 0)]
    docs_df = with_conflicting_columns(
        frame(
            spark, DOCUMENT_SCHEMA, clean_rows + non_alpha_rows + exact_dups + near_dups
        ),
        "score",
        "copy_no",
    )

    ids_by_stage, input_columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(sorted(values(docs_df, "doc_id")))

    assert ids_by_stage[:3] == [
        sorted(row[0] for row in rows)
        for rows in (
            clean_rows + exact_dups + near_dups,
            clean_rows + near_dups,
            clean_rows,
        )
    ]
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2])
        and sum(doc_id < 20 for doc_id in ids_by_stage[3]) > 40
    )
    assert (
        ids_by_stage[4] == ids_by_stage[3]
        and docs_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path):
    docs_df = frame(spark, DOCUMENT_SCHEMA, [(1, "Текст"), (2, "12"), (3, None)])
    assert values(
        corpus_pipeline.filter_languages(spark, docs_df, str(tmp_path)), "doc_id"
    ) == [1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
