"""Language identification by multinomial naive Bayes over hashed character n-grams.

Spark sums the n-gram counts of all labelled texts. The matrix of log-probabilities, whose size does not
depend on the corpus, is broadcast, and each task multiplies it by the sparse counts of a batch of texts.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skygap.llm.support.arrays import (
    SparseRows,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from skygap.llm.support.frames import (
    Kernel,
    broadcast,
    pack_row,
    text_or_empty,
    with_kernel_columns,
)
from skygap.llm.support.texts import (
    SPACE,
    build_char_class_mask,
    to_code_points,
    build_case_fold_table,
    small_batches,
)
from skygap.storage.folders import Scratch

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024**2
# A task flushes counts to Spark once it has buffered more than this many languages.
_LANGUAGES_PER_TASK = 32
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Holds the log-likelihoods ``log_chances[language, bucket]`` of n-grams of 1 to ``longest_ngram`` characters."""

    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray
    longest_ngram: int
    bucket_bits: int

    def posteriors(self, counts: SparseRows) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each text (columns)."""
        log_likelihoods = np.array(
            [counts.times(log_probs) for log_probs in self.log_chances]
        )
        # Rescale because each character is counted once per n-gram length, which would overstate the evidence.
        scores = log_likelihoods / self.longest_ngram + self.log_priors[:, None]
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)


class NgramCounter:
    """Counts hashed n-grams after lowercasing the text and collapsing each run of non-letters to one space."""

    def __init__(self, longest_ngram: int, bucket_bits: int) -> None:
        self._longest_ngram = longest_ngram
        self._bucket_bits = bucket_bits
        self._folding = build_case_fold_table(r"\p{L}\p{M}")
        self._letters = build_char_class_mask(r"\p{L}")

    def __call__(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return each text's n-gram counts and whether it contains a letter."""
        codes, offsets = self._normalised(texts)
        rows = offsets_to_row_indices(offsets).astype(np.uint32)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        row_ids, buckets = [], []
        for shift in range(min(self._longest_ngram, len(codes))):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ codes[shift:]
            ) * _GOLDEN_RATIO
            within_text = rows[shift:] == rows[: len(hashes)]
            row_ids.append(rows[shift:][within_text])
            buckets.append(hashes[within_text] >> np.uint32(32 - self._bucket_bits))
        counts = SparseRows.counting(
            np.concatenate(row_ids),
            np.concatenate(buckets),
            len(texts),
            self._bucket_bits,
        )
        return counts, np.logical_or.reduceat(self._letters.take(codes), offsets[:-1])

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = to_code_points(texts)
        codes = self._folding.take(codes)
        is_letter = codes != SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        return codes[keep_mask], lengths_to_offsets(
            row_sums(keep_mask, offsets).astype(np.int64)
        )


def train_language_model(
    labelled: DataFrame,
    longest_ngram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Duplicate rows are counted each time. If no rows qualify, the model has no languages.

    Raises:
        ValueError: If there are so many languages that the model would exceed ``MAX_MODEL_BYTES``.
    """
    num_buckets = 2**bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(longest_ngram, bucket_bits)
        # The extra element after the last bucket stores the document count.
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in small_batches(batches):
            counts, has_letters = counter(batch["text"])
            for row, language in zip(
                np.flatnonzero(has_letters),
                batch["lang"].filter(has_letters).to_pylist(),
            ):
                row_slice = slice(*counts.offsets[row : row + 2])
                totals[language][counts.columns[row_slice]] += counts.values[row_slice]
                totals[language][num_buckets] += 1
                if len(totals) > _LANGUAGES_PER_TASK:
                    yield _counts_to_record_batch(*totals.popitem())
        yield from (_counts_to_record_batch(*entry) for entry in totals.items())

    examples = labelled.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = examples.mapInArrow(
        count_ngrams, "lang string, bucket int, n long"
    )
    with Scratch(labelled.sparkSession, "language") as scratch:
        totals = scratch.table(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
            "counts",
        )
        if (
            totals.filter(col("bucket") == num_buckets).count() * num_buckets * 4
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"too many languages for {num_buckets} buckets each; lower bucket_bits"
            )
        return _build_model_from_counts(
            totals.toArrow(), longest_ngram, bucket_bits, smoothing
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties are broken alphabetically. Returns one row per input row, without a shuffle.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def build_kernel() -> Kernel:
        local_model = broadcast_model.value
        counter = NgramCounter(local_model.longest_ngram, local_model.bucket_bits)
        labels = pa.array([*local_model.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> list[pa.Array]:
            counts, has_letters = counter(texts)
            probs = (
                local_model.posteriors(counts)
                if local_model.languages
                else np.zeros((1, len(texts)))
            )
            label_indices = np.where(
                has_letters, probs.argmax(axis=0), len(local_model.languages)
            )
            return [
                labels.take(label_indices),
                pa.array(probs.max(axis=0) * has_letters),
            ]

        return predict

    return with_kernel_columns(
        docs, text_or_empty(), "lang_pred string, score double", build_kernel
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose detected language scores at least ``min_score`` and is in ``languages``, if given."""
    allowed = [
        lang
        for lang in model.languages
        if lang != UNDETERMINED and (languages is None or lang in languages)
    ]
    scored = identify_languages(docs.select(pack_row(docs), "text"), model)
    return scored.filter(
        col("lang_pred").isin(allowed) & (col("score") >= min_score)
    ).select("row.*")


def _counts_to_record_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets.astype(np.int32),
            "n": counts[buckets],
        }
    )


def _build_model_from_counts(
    totals: pa.Table, longest_ngram: int, bucket_bits: int, smoothing: float
) -> LanguageModel:
    languages = sorted(totals["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), 2**bucket_bits + 1))
    rows = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    count_matrix[rows, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = count_matrix[:, :-1]
    doc_counts = count_matrix[:, -1]
    # N-grams unseen in every language carry no signal; smoothing them would favour the language with the least data.
    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_probs = np.zeros(ngram_counts.shape, np.float32)
    log_probs[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probs,
        longest_ngram,
        bucket_bits,
    )
