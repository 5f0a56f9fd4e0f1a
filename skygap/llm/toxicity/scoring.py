"""Train a severity model on a bounded sample of labeled documents and use it to score a corpus.

Features are binary indicators for words and word prefixes. Prefixes generalize to inflected forms that are absent
from the training data. Feature selection runs in Spark, so only features associated with the labels are fitted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from skygap.llm.support.arrays import (
    SparseRows,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    count_values,
)
from skygap.llm.support.frames import (
    Kernel,
    broadcast,
    text_or_empty,
    with_kernel_columns,
)
from skygap.llm.support.texts import WordSplitter
from skygap.llm.toxicity.ordinal import OrdinalModel, fit_ordinal
from skygap.storage.folders import Scratch

# Each word yields one feature per prefix length. None means the whole word.
_WORD_PREFIX_LENGTHS = (4, 5, 7, None)
# Candidate G-statistic cutoffs for feature selection. About one feature in a million reaches the first by chance,
# and one in twenty reaches the last.
EVIDENCE_CUTOFFS = (24.0, 20.0, 16.0, 12.0, 8.0, 4.0)
_FOLDS = 3
# A feature is a toxicity marker if its frequency ratio of toxic to non-toxic texts exceeds this value.
_MARKER_LIFT = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model over hashed ``features``, with the ``grades`` it predicts in ascending order."""

    features: np.ndarray
    grades: np.ndarray
    ordinal: OrdinalModel


@dataclass(frozen=True)
class Examples:
    """A training set with binary feature indicators and a grade for each labeled document. Grade 0 is non-toxic."""

    features: np.ndarray
    presence: SparseRows
    grades: np.ndarray

    def graded_by_intensity(self, levels: int = 3) -> "Examples":
        """Convert binary labels to grades by binning toxic examples from 1 to ``levels`` by toxicity marker count."""
        is_toxic = self.grades > 0
        if is_toxic.all() or not is_toxic.any():
            return self
        num_features = len(self.features)
        toxic_freq, non_toxic_freq = (
            self.presence.transposed_times(mask / mask.sum(), num_features)
            for mask in (is_toxic, ~is_toxic)
        )
        marker_counts = self.presence.times(toxic_freq > _MARKER_LIFT * non_toxic_freq)
        bin_edges = np.unique(
            np.quantile(marker_counts[is_toxic], np.arange(1, levels) / levels)
        )
        return replace(
            self, grades=is_toxic * (1 + np.searchsorted(bin_edges, marker_counts))
        )

    def fit(self, l2_penalty: float = 0.1) -> ToxicityModel:
        """Fit a model on the observed grades. Given one grade it always predicts that grade; given no examples, 0."""
        grades, grade_indices = np.unique(self.grades, return_inverse=True)
        ordinal = fit_ordinal(
            self.presence, len(self.features), grade_indices, l2_penalty
        )
        return ToxicityModel(
            self.features, grades if len(grades) else np.zeros(1, np.int64), ordinal
        )


def collect_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 1024,
    min_evidence: float | Sequence[float] = EVIDENCE_CUTOFFS,
) -> Examples:
    """Join documents with their labels and collect a bounded training sample to the driver.

    Labels with a null ``doc_id``, a null grade or no matching document are ignored. A document with multiple
    labels gets its highest grade, and duplicate documents count once.

    Args:
        label_col: The column of ``labels_df`` containing non-negative integer grades.
        max_examples: Maximum number of training documents. They are sampled by ID hash and are not truncated.
        max_features: Maximum number of features to keep, ranked by the G-statistic of presence against grade.
        min_evidence: Minimum G-statistic for a feature. If several are given, the best is chosen by cross-validation.
            If no feature reaches any cutoff, the features with the highest statistic are kept.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("long").alias("grade")
    ).dropna()
    max_grades_df = valid_labels_df.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample_df = max_grades_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    texts_df = texts_df.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    with Scratch(docs_df.sparkSession, "toxicity") as scratch:
        bags_df = scratch.table(
            with_kernel_columns(
                texts_df, col("text"), "bag array<long>", _make_feature_set_kernel
            ).drop("text"),
            "bags",
        )
        bags_df = bags_df.withColumn("fold", pmod(xxhash64("doc_id"), lit(_FOLDS)))
        g_stats, *cv_g_stats = _select_top_features(bags_df, max_features, scratch)
        features = pd.concat([g_stats, *cv_g_stats]).index.unique().to_numpy(np.int64)

        def index_features(bags: pa.Array) -> list[pa.Array]:
            matrix = _build_binary_features(
                pd.Index(features),
                bags.flatten().to_numpy(),
                lengths_to_offsets(bags.value_lengths()),
            )
            return [list_array(matrix.columns.astype(np.int32), matrix.offsets)]

        table = (
            with_kernel_columns(
                bags_df, col("bag"), "bag array<int>", lambda: index_features
            )
            .toArrow()
            .sort_by("doc_id")
        )
    feature_indices = table["bag"].combine_chunks()
    columns = feature_indices.flatten().to_numpy()
    presence = SparseRows(
        lengths_to_offsets(feature_indices.value_lengths()),
        columns,
        np.ones(len(columns), np.int8),
    )
    examples = Examples(features, presence, table["grade"].to_numpy())
    cutoffs = [
        cutoff for cutoff in np.atleast_1d(min_evidence) if cutoff <= g_stats.max()
    ] or [g_stats.max()]
    cutoff = _select_best_cutoff(
        examples, table["fold"].to_numpy(), cv_g_stats, cutoffs
    )
    return _part(examples, np.ones(len(table), bool), g_stats.index[g_stats >= cutoff])


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full ``text`` of each row, treating null as empty. Preserves the row count and does not shuffle.

    Returns:
        The input rows with ``expected_severity`` (mean grade), ``severity_grade`` (median grade, the lower on a tie),
        ``toxic_probability`` (probability of a grade above 0) and ``toxic`` (whether that probability exceeds 0.5).
    """
    broadcast_model = broadcast(docs_df.sparkSession, model)

    def make_kernel() -> Kernel:
        splitter = WordSplitter()
        vocabulary = pd.Index(broadcast_model.value.features)
        grades = broadcast_model.value.grades

        def score(texts: pa.Array) -> list[pa.Array]:
            exceedance_probs = broadcast_model.value.ordinal.exceeding(
                _build_binary_features(vocabulary, *_extract_features(splitter, texts))
            )
            grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
            median = grades[(exceedance_probs > 0.5).sum(axis=1)]
            columns = (
                grade_probs @ grades,
                median,
                (grade_probs @ (grades > 0)).clip(0, 1),
                median > 0,
            )
            return [pa.array(column) for column in columns]

        return score

    output_ddl = "expected_severity double, severity_grade long, toxic_probability double, toxic boolean"
    return with_kernel_columns(docs_df, text_or_empty(), output_ddl, make_kernel)


def _extract_features(
    splitter: WordSplitter, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = splitter(texts)
    hashes = np.stack(
        [words.hashes(prefix_length) for prefix_length in _WORD_PREFIX_LENGTHS], axis=1
    )
    return hashes.ravel().view(np.int64), offsets * len(_WORD_PREFIX_LENGTHS)


def _make_feature_set_kernel() -> Kernel:
    splitter = WordSplitter()

    def extract_distinct_features(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = _extract_features(splitter, texts)
        feature_sets = [
            count_values(hashes[start:end])[0]
            for start, end in pairwise(offsets.tolist())
        ]
        return [
            list_array(
                np.concatenate(feature_sets),
                lengths_to_offsets([len(features) for features in feature_sets]),
            )
        ]

    return extract_distinct_features


def _build_binary_features(
    vocabulary: pd.Index, hashes: np.ndarray, offsets: np.ndarray
) -> SparseRows:
    columns = vocabulary.get_indexer(hashes)
    matched_positions = np.flatnonzero(columns >= 0)
    rows = np.searchsorted(offsets, matched_positions, "right") - 1
    counts = SparseRows.counting(
        rows, columns[matched_positions], len(offsets) - 1, len(vocabulary).bit_length()
    )
    return replace(counts, values=np.ones_like(counts.values))


def _part(examples: Examples, row_mask: np.ndarray, features: pd.Index) -> Examples:
    """Return the examples selected by ``row_mask``, restricted to the given features."""
    offsets = examples.presence.offsets
    columns = features.get_indexer(examples.features)[examples.presence.columns]
    selected_positions = np.flatnonzero(
        (columns >= 0) & row_mask[offsets_to_row_indices(offsets)]
    )
    lengths = np.diff(np.searchsorted(selected_positions, offsets))[row_mask]
    presence = SparseRows(
        lengths_to_offsets(lengths),
        columns[selected_positions],
        np.ones(len(selected_positions), np.int8),
    )
    return Examples(features.to_numpy(np.int64), presence, examples.grades[row_mask])


def _select_best_cutoff(
    examples: Examples,
    fold_ids: np.ndarray,
    cv_g_stats: list[pd.Series],
    cutoffs: list[float],
) -> float:
    """Return the cutoff with the best cross-validated F1 for toxic vs. non-toxic. Ties go to the strictest cutoff.

    Each validation fold is excluded from both feature selection and training.
    """
    binary_examples = replace(examples, grades=np.minimum(examples.grades, 1))
    is_toxic = binary_examples.grades > 0

    def compute_cv_f1(cutoff: float) -> float:
        predictions = np.zeros(len(is_toxic), bool)
        for fold, g_stats in enumerate(cv_g_stats):
            held_out = fold_ids == fold
            features = g_stats.index[g_stats >= cutoff]
            model = _part(binary_examples, ~held_out, features).fit()
            exceedance_probs = model.ordinal.exceeding(
                _part(binary_examples, held_out, features).presence
            )
            predictions[held_out] = (
                model.grades[(exceedance_probs > 0.5).sum(axis=1)] > 0
            )
        return (
            2
            * (predictions & is_toxic).sum()
            / max(predictions.sum() + is_toxic.sum(), 1)
        )

    return (
        max(sorted(cutoffs, reverse=True), key=compute_cv_f1)
        if len(cutoffs) > 1
        else cutoffs[0]
    )


def _select_top_features(
    bags_df: DataFrame, max_features: int, scratch: Scratch
) -> list[pd.Series]:
    """Return the top G-statistics (presence vs. grade) by feature: first for all data, then with each fold held out."""

    def count_per_split(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            array(*(count_if(col("fold") != fold) for fold in range(-1, _FOLDS))).alias(
                "n"
            )
        )

    def log_likelihood_sql(successes: str, trials: str) -> str:
        return " + ".join(
            f"nvl({n} * ln({n} / {trials}), 0)"
            for n in (successes, f"({trials} - {successes})")
        )

    sizes_df = scratch.table(
        count_per_split(bags_df, "grade").withColumnRenamed("n", "sizes"), "sizes"
    )
    counts_df = count_per_split(
        bags_df.select("grade", "fold", explode("bag").alias("feature")),
        "feature",
        "grade",
    )
    counts_df = scratch.table(counts_df.join(F.broadcast(sizes_df), "grade"), "counts")
    grade_sizes = sizes_df.collect()
    g_stats_by_split = []
    for split in range(_FOLDS + 1):
        num_examples = str(sum(row.sizes[split] for row in grade_sizes) or 1)
        g_stat_sql = f"2 * (sum({log_likelihood_sql('count', 'size')}) - ({log_likelihood_sql('sum(count)', num_examples)}))"
        observed_df = counts_df.selectExpr(
            "feature", f"n[{split}] AS count", f"sizes[{split}] AS size"
        ).where("count > 0")
        scored_df = observed_df.groupBy("feature").agg(
            expr(f"round({g_stat_sql}, 6) AS evidence")
        )
        top_features = (
            scored_df.orderBy(desc("evidence"), "feature").limit(max_features).toArrow()
        )
        g_stats_by_split.append(
            pd.Series(
                top_features["evidence"].to_numpy(), top_features["feature"].to_numpy()
            )
        )
    return g_stats_by_split
