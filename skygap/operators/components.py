"""Connected components by randomised contraction.

In each iteration, every node picks the minimum-hash node among itself and its neighbours as its leader, and edges
are remapped to the leaders. This shrinks any graph, including chains and hubs, by a constant expected factor
(Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Iteration continues
until no edges remain, so the iteration count is logarithmic in the size of the largest component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skygap.operators.lookup import lookup_join
from skygap.storage.folders import Scratch, materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each node of an undirected graph with its connected component.

    Args:
        edges: Non-null ``src``, ``dst`` and ``group_cols`` columns. Use a self-loop to include
            an isolated node in the result.
        group_cols: Columns that partition the edges into independent graphs.

    Returns:
        ``group_cols``, ``node`` and ``root``, the representative node of the component.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        # Use tables because a checkpoint retains Spark's size estimate, which is cubed by each iteration's joins.
        leader_tables = []
        while not leader_tables or not edges.isEmpty():
            seed = len(leader_tables)
            leader_tables.append(
                scratch.table(
                    _select_leaders(edges, group_cols, seed), f"leaders-{seed}"
                )
            )
            edges = scratch.table(
                _contract_edges(edges, leader_tables[-1], group_cols), f"edges-{seed}"
            )

        roots = leader_tables.pop()
        for leaders in reversed(leader_tables):
            root_mapping = roots.selectExpr(
                *group_cols, "node AS root", "root AS final_root"
            )
            roots = lookup_join(
                leaders, root_mapping, [*group_cols, "root"], "left"
            ).selectExpr(*group_cols, "node", "coalesce(final_root, root) AS root")
        return materialize(roots, "roots")


def connected_components_with_sizes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``least_node``) and size (``nodes``)."""
    roots = connected_components(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("least_node"), count("*").alias("nodes")
    )
    return lookup_join(roots, components, ["root"]).drop("root")


def _select_leaders(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    endpoints_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in ("src", "dst")
    )
    return (
        edges.selectExpr(
            *group_cols,
            f"least({endpoints_sql}) AS best",
            "explode(array(src, dst)) AS node",
        )
        .groupBy(*group_cols, "node")
        .agg(F.min("best")["node"].alias("root"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            leaders.selectExpr(
                *group_cols, f"node AS {endpoint}", f"root AS {endpoint}_root"
            ),
            [*group_cols, endpoint],
        )
    return (
        edges.filter("src_root != dst_root")
        .selectExpr(
            *group_cols,
            "least(src_root, dst_root) AS src",
            "greatest(src_root, dst_root) AS dst",
        )
        .distinct()
    )
