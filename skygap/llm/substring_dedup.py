"""Deduplicate passages using content-defined chunking with a gear rolling hash.

Chunk boundaries fall where the gear hash of the last 16 characters is the minimum of a sliding window. They depend
only on nearby text, so a passage is chunked the same way wherever it appears, and an insertion affects only adjacent
chunks. Chunk sizes vary less than with a bit-mask test, so duplicate chunks cover all of a repeated passage except
about 40 characters at each end. A run of one short word or symbol is split into identical chunks.

Chunking does not rely on whitespace, but it misses the ends of a passage and can miss a passage of short words
entirely. Duplicates are therefore also matched word by word from seeds; every sufficiently long passage contains one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from skygap.llm.support.arrays import (
    list_array,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    rolling_reduce,
)
from skygap.llm.support.bloom import BloomFilter, sparse_left_join
from skygap.llm.support.frames import (
    Kernel,
    document_join_key,
    pack_row,
    text_or_empty,
    with_kernel_columns,
)
from skygap.llm.support.texts import TextSegments, to_code_points
from skygap.llm.word_windows import SEGMENTS_SCHEMA, WordWindows
from skygap.storage.folders import Scratch, materialize

ADDED_COLUMNS = ("removed_chars", "removed_spans", "repeated_chars")
_GEAR_BITS = 16


@dataclass(frozen=True)
class Chunker:
    """Splits texts about every ``window / 2`` characters, with content-defined boundaries at least ``min_chars`` apart."""

    window: int = 64
    min_chars: int = 16

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Return the 64-bit digests and end offsets of each text's chunks."""
        # Padding keeps a text's chunk boundaries independent of adjacent texts in the batch.
        padding = self.window + self.min_chars + _GEAR_BITS
        code_points, offsets = to_code_points(texts, "\0" * padding)
        starts = offsets[:-1] + padding
        ends = offsets[1:] - padding
        hashes = compute_gear_hashes(code_points)
        forward_min = rolling_reduce(np.minimum, hashes[::-1], self.window)[::-1]
        minima = (
            np.flatnonzero(
                rolling_reduce(np.maximum, forward_min, self.window) == hashes
            )
            + 1
        )

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[self._spaced(minima, starts)] = True
        is_boundary[offsets] = is_boundary[starts] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
        in_text = (boundaries[:-1] >= starts[rows]) & (boundaries[1:] <= ends[rows])
        digests = TextSegments(code_points, np.diff(boundaries)).hashes().view(np.int64)
        list_offsets = np.searchsorted(rows[in_text], np.arange(len(offsets)))
        chunk_ends = (boundaries[1:] - starts[rows]).astype(np.int32)
        return [
            list_array(digests[in_text], list_offsets),
            list_array(chunk_ends[in_text], list_offsets),
        ]

    def _spaced(self, minima: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keep minima at least ``min_chars`` after the previous one, and every n-th in denser, evenly spaced runs."""
        gaps = np.minimum(np.diff(minima, prepend=0), self.min_chars)
        gap_run_offsets = run_offsets(
            np.searchsorted(starts, minima) * self.min_chars + gaps
        )
        run_positions = (
            np.arange(1, len(minima) + 1)
            - gap_run_offsets[offsets_to_row_indices(gap_run_offsets)]
        )
        return minima[run_positions % -(-self.min_chars // gaps) == 0]


def compute_gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + gear[character]`` at every position by recursive doubling."""
    gear = mix64(
        np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint64)
    ).astype(np.uint16)
    hashes, shift = gear.take(code_points), 1
    while shift < _GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def remove_repeated_passages(
    docs: DataFrame,
    min_chars: int = 128,
    within_documents: bool = False,
    chunker: Chunker = Chunker(),
    min_words: int = 50,
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document's full ``text``.

    Every duplicate of at least ``min_words`` whitespace-separated words is removed from its first word to its last.
    Runs of at least ``min_chars`` characters whose chunks all occur earlier are also removed, regardless of word count.

    "Earlier" means in a document with a smaller ``doc_id`` (nulls last) or, with ``within_documents``, also earlier in
    the same document. The defaults preserve short repeats such as a shared sentence or refrain. Null and empty texts
    are unchanged. Rows with the same ID and text count as one document and get the same result. Each input row
    produces one output row.

    Returns:
        The rows with deduplicated ``text``, plus ``removed_chars``, ``removed_spans`` (0-based code point offsets into
        the original, ``start`` inclusive and ``end`` exclusive) and ``repeated_chars``, which includes first occurrences.
    """
    rows = _assign_document_numbers(docs)
    with Scratch(docs.sparkSession, "passages") as scratch:
        chunk_spans = _find_repeated_chunks(
            rows, chunker, within_documents, scratch
        ).filter(f"end - start >= {min_chars}")
        word_spans = _find_repeated_windows(
            rows, WordWindows(min_words), within_documents, scratch
        )
        passages = materialize(
            _aggregate_passages(chunk_spans.unionByName(word_spans)), "passages"
        )

    spans = coalesce("spans", array().cast("array<struct<start: int, end: int>>"))
    deduplicated_text = when(
        size(spans) > 0, _remove_spans(col("row.text"), spans)
    ).otherwise(col("row.text"))
    annotated = sparse_left_join(rows, passages, "document").select(
        col("row").withField("text", deduplicated_text).alias("row"),
        coalesce("removed", lit(0)).alias("removed_chars"),
        spans.alias("removed_spans"),
        coalesce("repeated", lit(0)).alias("repeated_chars"),
    )
    return annotated.select("row.*", *ADDED_COLUMNS)


def _assign_document_numbers(docs: DataFrame) -> DataFrame:
    """Pair each ``row`` with a numeric ``document`` key that increases in document order.

    Every text segment carries this key, and Spark compares and groups numbers much faster than structs. Integer IDs
    are used directly unless any is null or duplicated; only the fallback shuffles the rows to join them to their ranks.
    """
    row = pack_row(docs, ADDED_COLUMNS)
    doc_ids = docs.select("doc_id")
    ambiguous_ids = (
        doc_ids.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if isinstance(doc_ids.schema[0].dataType, IntegralType) and ambiguous_ids.isEmpty():
        return docs.select(col("doc_id").alias("document"), row)
    rows = docs.select(document_join_key(), row)
    with Scratch(docs.sparkSession, "ranks") as scratch:
        sorted_keys = rows.select("identity").distinct().orderBy("identity")
        ranks = scratch.table(
            sorted_keys.withColumn("document", monotonically_increasing_id()), "ranks"
        )
        return materialize(
            rows.join(ranks, "identity").select("document", "row"), "numbered"
        )


def _find_repeated_chunks(
    rows: DataFrame, chunker: Chunker, within_documents: bool, output_scratch: Scratch
) -> DataFrame:
    """Return the merged spans of chunks that also occur elsewhere."""
    with Scratch(rows.sparkSession, "chunks") as scratch:
        schema = "digests array<long>, ends array<int>"
        chunked = with_kernel_columns(
            rows, text_or_empty("row.text"), schema, lambda: chunker
        )
        chunks = (
            scratch.table(chunked.drop("row"), "chunks")
            .select("document", "ends", posexplode("digests").alias("number", "digest"))
            .selectExpr(
                "digest",
                "document",
                "nvl(get(ends, number - 1), 0) AS start",
                "ends[number] AS end",
            )
        )
        return output_scratch.table(
            _runs(_find_duplicate_spans(chunks, within_documents, scratch)),
            "chunk-runs",
        )


def _find_repeated_windows(
    rows: DataFrame,
    segmenter: WordWindows,
    within_documents: bool,
    output_scratch: Scratch,
) -> DataFrame:
    """Return the merged spans of word windows that also occur elsewhere.

    If all segments that share a seed are identical, as inside a duplicated passage, they are matched in place of their
    windows. If they differ, as at the ends of a passage, the texts are reread and each window is matched individually.
    """

    def segment_texts(df: DataFrame, kernel: Kernel) -> DataFrame:
        return with_kernel_columns(
            df, text_or_empty("row.text"), SEGMENTS_SCHEMA, lambda: kernel
        ).drop("row")

    explode_exprs = "document", "inline(pieces)"
    with Scratch(rows.sparkSession, "windows") as scratch:
        with Scratch(rows.sparkSession, "seeds") as seed_scratch:
            seed_segments = seed_scratch.table(
                segment_texts(rows, segmenter.stretches), "stretches"
            ).selectExpr(*explode_exprs)
            aggregates = count("*").alias("count"), F.expr(
                "min(digest) != max(digest) AS varies"
            )
            seeds = (
                seed_segments.groupBy("seed")
                .agg(*aggregates)
                .filter("count > 1")
                .select("seed", "varies")
            )
            seeds = seed_scratch.table(seeds, "seeds")
            mismatch_filter = BloomFilter.of(seeds.filter("varies"), "seed")
            mismatched, remaining = mismatch_filter.split(seed_segments, "seed")
            matched, _ = BloomFilter.of(seeds, "seed").split(remaining, "seed")
            rescan_keys = seed_scratch.table(
                mismatched.select("document").distinct(), "holders"
            )
            rescan_rows, _ = BloomFilter.of(rescan_keys, "document").split(
                rows, "document"
            )
            windows, _ = mismatch_filter.split(
                segment_texts(rescan_rows, segmenter.windows).selectExpr(
                    *explode_exprs
                ),
                "seed",
            )
            segments = scratch.table(
                matched.unionByName(windows).drop("seed"), "pieces"
            )
        return output_scratch.table(
            _runs(_find_duplicate_spans(segments, within_documents, scratch)),
            "word-runs",
        )


def _find_duplicate_spans(
    segments: DataFrame, within_documents: bool, scratch: Scratch
) -> DataFrame:
    """Return the spans whose digest also occurs elsewhere. ``goes`` flags later occurrences for removal.

    Segments with a very common digest are partially aggregated before the shuffle, and Spark's skew join handling
    splits them in the join.
    """
    location = (
        struct("document", "start", "end") if within_documents else col("document")
    )
    location_bounds = segments.groupBy("digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    duplicate_digests = scratch.table(
        location_bounds.filter("first != last").drop("last"), "digests"
    )
    candidates, _ = BloomFilter.of(duplicate_digests, "digest").split(
        segments, "digest"
    )
    should_remove = (location != col("first")).alias("goes")
    return candidates.join(duplicate_digests, "digest").select(
        "document", should_remove, "start", "end"
    )


def _runs(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document: all spans, and separately those to remove (flagged ``goes``)."""
    endpoint_exprs = {
        "starts": "start",
        "ends": "end",
        "cut_starts": "if(goes, start, NULL)",
        "cut_ends": "if(goes, end, NULL)",
    }
    sorted_endpoints = (
        sort_array(collect_list(F.expr(expr))).alias(name)
        for name, expr in endpoint_exprs.items()
    )
    merged = concat(
        _merge_spans("starts", "ends", goes=False),
        _merge_spans("cut_starts", "cut_ends", goes=True),
    )
    return (
        spans.repartition("document")
        .groupBy("document")
        .agg(*sorted_endpoints)
        .select("document", inline(merged))
    )


def _merge_spans(starts: str, ends: str, goes: bool) -> Column:
    """Merge spans from independently sorted starts and ends. A gap occurs where an end precedes the next start."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    flag = lit(goes).alias("goes")
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(flag, start.alias("start"), end.alias("end")),
    )


def _aggregate_passages(duplicate_spans: DataFrame) -> DataFrame:
    """Return each document's ``spans`` to remove, their total length, and the total length of duplicated text."""
    length = col("end") - col("start")
    merged = _runs(duplicate_spans)
    return merged.groupBy("document").agg(
        sort_array(collect_list(when(col("goes"), struct("start", "end")))).alias(
            "spans"
        ),
        F.sum(when(col("goes"), length)).alias("removed"),
        F.sum(when(~col("goes"), length)).alias("repeated"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(text)))
    return array_join(
        zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start)),
        "",
    )
