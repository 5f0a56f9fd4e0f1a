"""Train the node classifier on annotated pages and apply it to a DataFrame of pages."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from skygap.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from skygap.llm.extraction.dom import Forest
from skygap.llm.extraction.features import build_node_features
from skygap.llm.support.frames import broadcast, text_or_empty, with_kernel_columns
from skygap.llm.support.texts import decode_texts

_SLICE_BYTES = 1024**2


def train_extractor(
    annotated_df: DataFrame, max_pages: int = 3000, nodes_per_page: int = 64
) -> BoostedTrees:
    """Train a main-text node classifier on pages whose ``html`` is labeled with ``data-main`` attributes.

    Training samples up to ``max_pages`` pages, selected by hash, and up to ``nodes_per_page`` nodes from each.
    With no training samples, the model predicts no main text.
    """

    def sample_nodes(pages: pa.Array) -> list[pa.Array]:
        forest = Forest(decode_texts(pages))
        has_text = forest.subtree_sums(forest.chars) > 0
        labeled_rows = np.vstack(
            [
                forest.subtree_sums(forest.chars * forest.label) > 0,
                build_node_features(forest),
            ]
        ).T
        samples = []
        for start, end in pairwise(forest.offsets):
            nodes = np.random.default_rng(end - start).permutation(
                start + np.flatnonzero(has_text[start:end])
            )
            samples.append(labeled_rows[nodes[:nodes_per_page]].tobytes())
        return [pa.array(samples, pa.binary())]

    pages = (
        annotated_df.select(text_or_empty("html").alias("html"))
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    repartitioned_df = pages.repartition(
        annotated_df.sparkSession.sparkContext.defaultParallelism
    )
    samples = with_kernel_columns(
        repartitioned_df,
        col("html"),
        "nodes binary",
        lambda: sample_nodes,
        _SLICE_BYTES,
    ).select("nodes")
    n_cols = 1 + len(build_node_features(Forest([""])))
    train_data = np.frombuffer(
        b"".join(sorted(samples.toArrow()["nodes"].to_pylist())), np.float32
    ).reshape(-1, n_cols)
    return fit_boosted_trees(
        np.ascontiguousarray(train_data[:, 1:].T), train_data[:, 0]
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and its length ``n_chars``. Returns one row per input row.

    Blocks are output in document order, one per line; ``<br>`` also ends a block. Within a block, character references
    are decoded and whitespace is collapsed to single spaces. Null, empty or boilerplate-only pages yield an empty string.
    """
    model_bc = broadcast(pages.sparkSession, model)

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        texts = extract_main_texts(decode_texts(html), model_bc.value)
        return [
            pa.array(texts, pa.string()),
            pa.array([len(text) for text in texts], pa.int64()),
        ]

    return with_kernel_columns(
        pages,
        text_or_empty("html"),
        "text string, n_chars long",
        lambda: extract_batch,
        _SLICE_BYTES,
    )


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a batch."""
    forest = Forest(pages)
    has_text = forest.subtree_sums(forest.chars) > 0
    is_content = select_content_nodes(
        forest.parent, model.log_odds(build_node_features(forest)) * has_text
    )
    leaves = np.flatnonzero(is_content & (forest.chars > 0))
    blocks = [forest.texts[leaf] for leaf in leaves.tolist()]
    return [
        "\n".join(blocks[start:end])
        for start, end in pairwise(np.searchsorted(leaves, forest.offsets).tolist())
    ]


def select_content_nodes(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely set of content nodes, such that every selected node's parent is also selected.

    A bottom-up pass adds each positive score to the parent's score. A top-down pass then selects each node with a
    positive score and a selected parent. Nodes must come after their parents; a root is its own parent.
    """
    parents = parents.tolist()
    scores = log_odds.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] &= selected[parent]
    return np.array(selected)
