"""Compare the nodes of each neighbourhood in bounded-size blocks, regardless of the neighbourhood's size.

``members`` has one row (``centre``, ``node``, ``size``) per node in a neighbourhood, and ``texts`` maps each
``node`` to its ``text``. A block emits at most one row per node, never one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from skygap.llm.jaccard.shingles import build_token_sets
from skygap.llm.jaccard.similarity import Similarity, count_shared_tokens
from skygap.llm.support.groups import with_group_aggregates
from skygap.llm.support.texts import slice_by_bytes
from skygap.storage.folders import Scratch

NODES_PER_BLOCK = 64
_SHINGLES_PER_BLOCK = 500_000
# Cross-block comparisons use larger blocks, because each extra block replicates the neighbourhood once more.
_CROSS_BLOCK_FACTOR = 4


def find_spanning_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    freq_table: Broadcast,
    block_nodes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as the full similarity graph."""

    def assign_roots(block: pa.Table) -> pa.Table:
        # Sort the centre first so that it becomes the root of its component.
        block = block.take(
            np.argsort(
                block["node"].to_numpy() != block["centre"].to_numpy(), kind="stable"
            )
        )
        roots = block["node"].take(
            similarity.components(
                _build_block_token_sets(block, similarity, freq_table)
            )
        )
        return block.select(["centre", "node", "size", "blocks"]).append_column(
            "root", roots
        )

    def find_block_components(assignments: DataFrame) -> DataFrame:
        with_text = assignments.select(
            "centre", "node", "size", "blocks", "block"
        ).join(texts, "node")
        blocks = with_text.groupBy("centre", "block")
        return blocks.applyInArrow(
            assign_roots, "centre long, node long, size long, blocks long, root long"
        )

    with_block_count = with_group_aggregates(
        members, "centre", "node", blocks=_block_count(lit(True), block_nodes)
    )
    block_ids = "if(node = centre, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    local_roots = scratch.table(
        find_block_components(
            with_block_count.withColumn("block", explode(expr(block_ids)))
        ),
        "within-blocks",
    )

    # Every node has now been compared with its centre. Nodes not connected to it are hashed into the first blocks,
    # which are compared with all blocks. The remaining blocks are compared only with those first blocks.
    is_unmatched = col("root") != col("centre")
    unmatched_blocks = _block_count(is_unmatched, block_nodes * _CROSS_BLOCK_FACTOR)
    cross_block_members = with_group_aggregates(
        local_roots.filter("blocks > 1 AND node != centre").drop("blocks"),
        "centre",
        "node",
        strays=unmatched_blocks,
        blocks=unmatched_blocks
        + _block_count(~is_unmatched, block_nodes * _CROSS_BLOCK_FACTOR),
    ).filter("strays > 0")
    block_id = "if(root != centre, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), blocks - strays))"
    block_pairs = (
        cross_block_members.withColumn("own", expr(block_id))
        .withColumn(
            "other",
            explode(expr("sequence(0, if(root != centre, blocks, strays) - 1)")),
        )
        .withColumn("block", expr("least(own, other) * blocks + greatest(own, other)"))
    )
    return (
        local_roots.union(find_block_components(block_pairs))
        .filter("node != root")
        .selectExpr("node AS src", "root AS dst")
        .distinct()
    )


def count_linked_rows(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    freq_table: Broadcast,
    block_nodes: int,
) -> DataFrame:
    """Return ``linked_rows`` for each ``node``: the total row count of the other nodes that it matches.

    ``texts`` must include each node's row count as ``rows``. All block pairs in a neighbourhood are compared.
    A node pair that appears in several neighbourhoods is counted only in the first.
    """

    def count_matches(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        centre, low_block, high_block = (field.as_py() for field in key)
        centres = [ids.values.to_numpy() for ids in block["centres"]]
        is_new_pair = count_shared_tokens([ids[ids < centre] for ids in centres]) == 0
        if low_block != high_block:
            is_new_pair &= np.not_equal.outer(
                block["own"].to_numpy(), block["own"].to_numpy()
            )
        matches = (
            similarity.links(_build_block_token_sets(block, similarity, freq_table))
            & is_new_pair
        )
        return pa.table(
            {
                "node": block["node"],
                "linked_rows": (matches | matches.T) @ block["rows"].to_numpy(),
            }
        )

    # The collected list is bounded: a node has at most one centre per prefix token.
    with_centres = texts.join(
        members.groupBy("node").agg(collect_list("centre").alias("centres")), "node"
    )
    num_blocks = _block_count(lit(True), block_nodes * _CROSS_BLOCK_FACTOR)
    return (
        with_group_aggregates(members, "centre", "node", blocks=num_blocks)
        .selectExpr(
            "centre",
            "node",
            "pmod(xxhash64(node), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS met",
        )
        .selectExpr(
            "centre",
            "node",
            "own",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
        )
        .join(with_centres, "node")
        .groupBy("centre", "low", "high")
        .applyInArrow(count_matches, "node long, linked_rows long")
        .groupBy("node")
        .agg(F.sum("linked_rows").alias("linked_rows"))
    )


def _build_block_token_sets(
    block: pa.Table, similarity: Similarity, freq_table: Broadcast
) -> list[np.ndarray]:
    texts = block["text"].combine_chunks()
    return [
        tokens
        for chunk in slice_by_bytes(texts)
        for tokens in build_token_sets(texts[chunk], similarity.words, freq_table.value)
    ]


def _block_count(condition: Column, block_nodes: int) -> Column:
    """Return the number of blocks needed for the nodes in a neighbourhood that satisfy ``condition``."""
    num_shingles = F.sum(when(condition, col("size")).otherwise(0))
    return ceil(
        greatest(count_if(condition) / block_nodes, num_shingles / _SHINGLES_PER_BLOCK)
    )
