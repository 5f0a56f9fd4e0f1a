"""Cluster near-duplicate documents with an exact Jaccard self-join, without enumerating the pairs in a cluster.

1. Documents with identical token sets are deduplicated into one *node*.
2. Matching nodes share many tokens in their extended prefixes under the rarest-first ordering, which prunes most
   nodes, and at least one token in their standard prefixes. Each such token has a *centre*, the node in which it
   appears earliest, and all nodes containing a centre's tokens form its *neighbourhood*. Every matching pair
   therefore falls within a neighbourhood, and a cluster of near-duplicates produces few neighbourhoods.
3. Neighbourhoods are compared in bounded-size blocks, each including the centre. Within a block, the prefix filters
   of all orderings are intersected, the remaining candidates are verified, and only a spanning forest is returned.
4. Nodes still not connected to their centre are also compared with all other blocks, so no match is missed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from skygap.llm.jaccard.blocks import (
    NODES_PER_BLOCK,
    count_linked_rows,
    find_spanning_edges,
)
from skygap.llm.jaccard.shingles import build_frequency_table, build_token_sets
from skygap.llm.jaccard.similarity import Similarity
from skygap.llm.support.arrays import list_array, lengths_to_offsets
from skygap.llm.support.bloom import BloomFilter, sparse_left_join
from skygap.llm.support.frames import (
    document_join_key,
    pack_row,
    text_or_empty,
    with_kernel_columns,
)
from skygap.llm.support.groups import with_group_aggregates
from skygap.operators.components import connected_components
from skygap.storage.folders import Scratch, materialize


def find_near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = NODES_PER_BLOCK,
    count_links: bool = False,
) -> DataFrame:
    """Assign each row to its near-duplicate cluster.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text that is null or has no
    words has an empty set and matches nothing. Duplicate rows match like any other duplicates and each produce an
    output row. Other columns are ignored, and empty input yields empty output. Shingles are compared by a hash of
    over 52 bits.

    Args:
        block_nodes: Approximate number of texts from a neighbourhood that a task processes at once. Does not
            affect the result.
        count_links: Whether to add ``n_links``, the exact number of other rows that each row matches. Identical
            sets add no cost, but all distinct sets in a cluster are then compared, distributed over many tasks.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component, null only if all
        are null) and ``component_size`` in rows.
    """
    count_cols = ["n_links"] if count_links else []
    return _find_duplicate_components(
        docs, similarity, block_nodes, count_links
    ).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        *count_cols
    )


def drop_near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last), unchanged, from each ``find_near_copies`` cluster."""
    duplicates = _find_duplicate_components(docs, similarity, block_nodes).filter(
        "component_size > 1"
    )
    keep_flags = materialize(
        duplicates.selectExpr("identity", "identity = first AS stays").distinct(),
        "near-copies",
    )
    rows = docs.select(document_join_key(), pack_row(docs))
    candidates, unique = BloomFilter.of(keep_flags, "identity").split(rows, "identity")
    flagged = candidates.join(keep_flags, "identity", "left")
    canonical = (
        flagged.filter("stays").groupBy("identity").agg(first("row").alias("row"))
    )
    return (
        unique.select("row.*")
        .union(flagged.filter("stays IS NULL").select("row.*"))
        .union(canonical.select("row.*"))
    )


def _find_duplicate_components(
    docs: DataFrame, similarity: Similarity, block_nodes: int, count_links: bool = False
) -> DataFrame:
    """Return each row's ``identity`` and set ``size``, with its cluster's ``first`` identity and ``component_size``."""
    spark = docs.sparkSession
    rows = docs.select(document_join_key(), text_or_empty().alias("text"))
    freq_table = spark.sparkContext.broadcast(
        build_frequency_table(rows, similarity.words)
    )
    with Scratch(spark, "jaccard") as scratch:
        profiles = scratch.table(
            _build_set_profiles(rows, similarity, freq_table), "profiles"
        )
        non_empty = profiles.filter("size > 0")
        with_leader = with_group_aggregates(
            non_empty.select("fingerprint", "node"),
            "fingerprint",
            "node",
            leader=F.min("node"),
        )
        duplicates = scratch.table(
            with_leader.filter("node != leader").select("node", "leader"), "copies"
        )
        leaders = sparse_left_join(
            non_empty.drop("identity", "fingerprint"), duplicates, "node"
        ).filter("leader IS NULL")

        members = scratch.table(
            _find_candidate_neighbourhoods(leaders, similarity, scratch), "members"
        )
        texts = scratch.table(
            _texts(
                rows,
                scratch.table(_get_member_identities(profiles, members), "identities"),
            ),
            "texts",
        )
        edges = scratch.table(
            find_spanning_edges(
                members, texts, similarity, freq_table, block_nodes, scratch
            ),
            "links",
        )

        roots = connected_components(edges).withColumnRenamed("node", "leader")
        nodes = profiles.select("identity", "node", "size").join(
            duplicates, "node", "left"
        )
        nodes = nodes.withColumn("leader", coalesce("leader", "node"))
        if count_links:
            nodes = _with_link_counts(
                nodes, members, texts, similarity, freq_table, block_nodes
            )
        with_root = (
            nodes.join(roots, "leader", "left")
            .withColumn("root", coalesce("root", "leader"))
            .drop("leader")
        )
        with_root = materialize(with_root, "near-copy-roots")
    return with_group_aggregates(
        with_root, "root", "node", first=F.min("identity"), component_size=count("*")
    )


def _build_set_profiles(
    rows: DataFrame, similarity: Similarity, freq_table: Broadcast
) -> DataFrame:
    """Add a unique ``node`` id and the token set's ``size``, ``fingerprint``, extended ``prefix`` and ``overlap``."""

    def compute_profiles(texts: pa.Array) -> list[pa.Array]:
        token_sets = build_token_sets(texts, similarity.words, freq_table.value)
        prefixes = [similarity.long_prefix(tokens) for tokens in token_sets]
        return [
            pa.array([len(tokens) for tokens in token_sets], pa.int64()),
            pa.array(
                [similarity.long_prefix_overlap(len(tokens)) for tokens in token_sets],
                pa.int64(),
            ),
            pa.array(
                [xxhash.xxh3_128_digest(tokens) for tokens in token_sets], pa.binary()
            ),
            list_array(
                np.concatenate(prefixes).view(np.int64),
                lengths_to_offsets([len(prefix) for prefix in prefixes]),
            ),
        ]

    schema = "size long, overlap long, fingerprint binary, prefix array<long>"
    profiles = with_kernel_columns(rows, col("text"), schema, lambda: compute_profiles)
    return profiles.drop("text").withColumn("node", monotonically_increasing_id())


def _find_candidate_neighbourhoods(
    leaders: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``centre``, ``node`` and ``size`` for nodes with enough prefix overlap with other nodes."""
    postings = leaders.select(
        "node", "size", "overlap", posexplode("prefix").alias("place", "token")
    )
    shared_tokens = scratch.table(
        postings.groupBy("token").count().filter("count > 1").select("token"),
        "shared-tokens",
    )
    shared_postings = scratch.table(
        BloomFilter.of(shared_tokens, "token").split(postings, "token")[0], "postings"
    )
    candidates = (
        shared_postings.groupBy("node", "overlap").count().filter("count >= overlap")
    )
    in_standard_prefix = col("place").cast("long") * 100 <= col("size") * (
        100 - similarity.percent
    )
    # The smaller set of a matching pair has a tighter bound on unshared tokens, so the pair's first common token
    # must fall within its shorter indexing prefix.
    in_index_prefix = col("place").cast("long") * (100 + similarity.percent) <= col(
        "size"
    ) * (100 - similarity.percent)
    with_centre = with_group_aggregates(
        shared_postings.filter(in_standard_prefix).join(
            candidates, "node", "left_semi"
        ),
        "token",
        "node",
        centre=F.min(struct("place", "node"))["node"],
        useful=bool_or(in_index_prefix) & (count("*") > 1),
    )
    return with_centre.filter("useful").select("centre", "node", "size").distinct()


def _get_member_identities(profiles: DataFrame, members: DataFrame) -> DataFrame:
    return profiles.select("identity", "node").join(members, "node", "left_semi")


def _texts(rows: DataFrame, identities: DataFrame) -> DataFrame:
    """Look up the text of each node in ``identities``. Token sets are rebuilt from texts, which take less space."""
    candidates, _ = BloomFilter.of(identities, "identity").split(rows, "identity")
    return (
        candidates.dropDuplicates(["identity"])
        .join(identities, "identity")
        .select("node", "text")
    )


def _with_link_counts(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    freq_table: Broadcast,
    block_nodes: int,
) -> DataFrame:
    """Add ``n_links``: the number of other rows with the same ``leader``, plus the rows of all matching leaders."""
    weights = nodes.groupBy(col("leader").alias("node")).agg(count("*").alias("rows"))
    counts = count_linked_rows(
        members, texts.join(weights, "node"), similarity, freq_table, block_nodes
    )
    n_links = count("*") - 1 + coalesce(F.max("linked_rows"), lit(0))
    return with_group_aggregates(
        nodes.join(counts, "node", "left"), "leader", "node", n_links=n_links
    ).drop("linked_rows")
