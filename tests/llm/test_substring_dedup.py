"""Test substring deduplication based on content-defined chunking."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skygap.llm import substring_dedup
from skygap.llm.substring_dedup import (
    Chunker,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.builders import values
from tests.llm.corpus import documents, prose, with_conflicting_columns


def test_vectorized_gear_hash_matches_sequential_rolling_hash():
    code_points = np.array(
        [ord(char) for char in prose(Random(1), 40) + "漢😀"], np.uint32
    )
    expected, rolling_hash = [], 0
    for code_point in code_points:
        rolling_hash = (
            2 * rolling_hash + int(compute_gear_hashes(np.array([code_point]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(code_points).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    text = prose(Random(2), 2000)
    texts = [
        text,
        None,
        "start " + text[:5000] + "inserted" + text[5000:],
        "",
        "a" * 1000,
    ]
    digests, end_offsets = (column.to_pylist() for column in Chunker()(pa.array(texts)))
    assert len(digests[0]) > 200 and len(set(digests[0]) - set(digests[2])) <= 6
    assert [offsets[-1:] for offsets in end_offsets] == [
        [len(text)] if text else [] for text in texts
    ]
    assert Chunker()(pa.array(texts[2:3]))[0].to_pylist() == digests[2:3]


def test_removes_only_later_occurrences_of_repeated_passages(spark):
    rng, texts, injected_spans = Random(3), [], {}
    sentence = prose(rng, 12)
    for _ in range(60):
        passage = prose(rng, 51)
        for copy_index in range(3):
            prefix = prose(rng, rng.randrange(60)) + " "
            injected_spans[len(texts)] = (
                copy_index,
                len(prefix),
                len(prefix) + len(passage),
            )
            texts.append(f"{prefix}{passage} {prose(rng, rng.randrange(60))}")
        texts.append(f"{prose(rng, 50)} {sentence} {prose(rng, 50)}")
    texts.append(f"{prose(rng, 80)} " * 2)

    actual = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        text, (copy_index, passage_start, passage_end) = texts[
            row.doc_id
        ], injected_spans.get(row.doc_id, (0, 0, 0))
        assert (row.repeated_chars > 0) == (row.doc_id in injected_spans)
        if copy_index:
            ((start, end),) = row.removed_spans
            assert (
                passage_start - 3 <= start
                and end <= passage_end + 3
                and row.removed_chars == end - start >= 128
            )
            assert row.text == text[:start] + text[end:]
        else:
            assert (row.text, row.removed_chars, row.removed_spans) == (text, 0, [])


def test_removes_passages_of_short_words_at_exact_word_boundaries(spark):
    rng, texts, expected = Random(6), [], []
    for word_length, num_words in [(1, 49), (1, 50), (2, 51), (3, 51), (4, 50)] * 20:
        passage = " ".join(
            "".join(rng.choices("abcdefghé", k=word_length)) for _ in range(num_words)
        )
        for copy_index in range(2):
            prefix = (
                f"{prose(rng, rng.randrange(60))} {len(texts)}{'<>'[copy_index]}"
                + " \n"[copy_index]
            )
            texts.append(
                prefix
                + passage
                + " \n"[copy_index]
                + f"{len(texts)} {prose(rng, rng.randrange(60))}"
            )
            spans = (
                [(len(prefix), len(prefix) + len(passage))] if num_words >= 50 else []
            )
            expected.append((len(passage) * len(spans), spans * copy_index))
    actual = (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.repeated_chars, [tuple(span) for span in row.removed_spans])
        for row in actual
    ] == expected


@pytest.mark.parametrize("within_documents", [False, True])
def test_removed_spans_match_brute_force_for_overlapping_excerpts(
    spark, within_documents
):
    rng = Random(7)
    source_words = rng.choices("abcdefgh", k=3000)
    starts_by_doc = [rng.sample(range(2900), 3) for _ in range(40)]
    texts = [
        " ".join(
            word
            for pos in starts
            for word in source_words[pos : pos + rng.randrange(30, 130)]
        )
        for starts in starts_by_doc
    ]
    docs_df = documents(spark, enumerate(texts))
    first_occurrences = {}
    for row in (
        remove_repeated_passages(docs_df, 10**6, within_documents)
        .orderBy("doc_id")
        .collect()
    ):
        text, expected = texts[row.doc_id], set()
        for pos in range(0, len(text) - 98, 2):
            occurrence = row.doc_id, pos * within_documents
            if (
                first_occurrences.setdefault(text[pos : pos + 99], occurrence)
                != occurrence
            ):
                expected.update(range(pos, pos + 99))
        assert {
            pos for start, end in row.removed_spans for pos in range(start, end)
        } == expected


def test_detects_periodic_passages_regardless_of_prefix(spark):
    rng = Random(5)
    passages = ["a " * 120, "buy " * 60, "buy now " * 30, "=" * 240]
    texts = [
        f"{prose(rng, 20 + i)} {passage}{prose(rng, 20)}"
        for passage in passages
        for i in range(10)
    ]
    for row in remove_repeated_passages(documents(spark, enumerate(texts))).collect():
        assert row.repeated_chars >= 128 and row.removed_chars <= 246
        assert (row.removed_chars >= 128) == (row.doc_id % 10 > 0)


def test_chunk_boundaries_in_periodic_text_are_independent_of_batching():
    texts = ["\0" * 300, "ab" * 151, "", "\0" * 77 + "x", "ab" * 150]
    unbatched_offsets = [
        Chunker()(pa.array([text]))[1].to_pylist()[0] for text in texts
    ]
    assert Chunker()(pa.array(texts))[1].to_pylist() == unbatched_offsets


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    shared_text = prose(rng, 80)
    dup_row_text = prose(rng, 80)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) + "😀" for _ in range(300))
    long_text = rng.randbytes(500_000).hex()
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (3, shared_text),
        (4, dup_row_text),
        (4, dup_row_text),
        (5, cjk_text + long_text + cjk_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "removed_chars", "spans")
    deduped_df = remove_repeated_passages(docs_df, within_documents=True)
    actual = values(
        deduped_df.orderBy("doc_id"), "doc_id", "text", "removed_chars", "spans"
    )
    assert [row[:2] for row in actual[:-1]] == [
        (None, ""),
        (1, None),
        (2, ""),
        (3, shared_text),
        (4, dup_row_text),
        (4, dup_row_text),
    ]
    _, text, removed_chars, passthrough = actual[-1]
    assert (
        text.startswith(cjk_text + long_text)
        and len(rows[-1][1]) - len(text) == removed_chars > 450
        and passthrough == "mine"
    )


def test_repeated_chunks_are_shuffled_once_per_document_as_primitive_types(
    spark, monkeypatch
):
    text = prose(Random(8), 400)
    original_runs = substring_dedup._runs
    shuffle_stats = []

    def runs_spy(spans_df):
        shuffle_stats.append(
            (spans_df.count(), {dtype for _, dtype in spans_df.dtypes})
        )
        return original_runs(spans_df)

    monkeypatch.setattr(substring_dedup, "_runs", runs_spy)
    deduped_df = remove_repeated_passages(documents(spark, enumerate([text] * 10, -5)))
    assert values(deduped_df.orderBy("doc_id"), "text") == [text] + [""] * 9
    assert shuffle_stats[0] == (
        10 * len(Chunker()(pa.array([text]))[0][0]),
        {"bigint", "int", "boolean"},
    )


def test_distinct_texts_with_duplicate_or_null_ids_are_separate_documents(spark):
    rng = Random(9)
    text_a, text_b = prose(rng, 60), prose(rng, 60)
    rows = [
        (None, text_a),
        (2**63 - 1, text_a),
        (-7, text_a),
        (-7, text_a),
        (None, text_b),
        (None, text_b),
    ]
    docs_df = documents(
        spark, [(doc_id, f"{text} {i}") for i, (doc_id, text) in enumerate(rows)]
    )
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(docs_df, "document"), min_chars=10**6
    )
    actual = values(
        deduped_df.orderBy("doc_id"),
        "doc_id",
        "removed_chars",
        "repeated_chars",
        "document",
    )
    assert len(actual) == 6 and all(
        repeated_chars > 0 and passthrough == "mine"
        for _, _, repeated_chars, passthrough in actual
    )
    assert [row[:3] for row in actual if row[1] != row[2]] == [
        (None, 0, len(text_b)),
        (-7, 0, len(text_a)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
