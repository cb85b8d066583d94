"""Graph algorithms implemented as iterative joins. They run to convergence with no iteration limit.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration. It also means both sides of each join are stored tables,
so adaptive query execution (AQE) can split skewed nodes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, stack

from faresift.operators.selection import first_row_per_key
from faresift.workspace import materialize

# Each iteration stores only the labels it improved. These deltas are compacted at this interval.
_STEPS_PER_MERGE = 16


def best_labels(
    seeds: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    node: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute the best label of every node reachable from `seeds` (Bellman-Ford).

    Args:
        seeds: initial labels, consisting of the `node` and `order_by` columns.
        propagate: maps labels to candidate labels for their neighbours. It receives only the
            labels that improved in the previous iteration. A cycle must never improve a label.
    """
    frontier = materialize(first_row_per_key(seeds, node, order_by), "labels")
    labels, n_steps = frontier, 0
    while not frontier.isEmpty():
        candidates = labels.withColumn("_is_new", lit(False)).unionByName(
            propagate(frontier).withColumn("_is_new", lit(True))
        )
        improved = (
            first_row_per_key(candidates, node, [*order_by, "_is_new"])
            .filter("_is_new")
            .drop("_is_new")
        )
        frontier = materialize(improved, "labels")
        labels = labels.unionByName(frontier)
        n_steps = n_steps + 1
        if n_steps % _STEPS_PER_MERGE == 0:
            labels = materialize(first_row_per_key(labels, node, order_by), "labels")
    return first_row_per_key(labels, node, order_by)


def connected_components(input_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``leader``.

    `input_edges` has the non-null `scope` columns, which identify independent graphs, and the
    endpoints ``node`` and ``other``. In each iteration a node takes the minimum label of its
    neighbours and its leader, and propagates that label to its leader. Long chains therefore
    converge in roughly O(log n) iterations (Shiloach-Vishkin hooking and shortcutting).
    """
    node = col("node")
    other = col("other")
    leader = col("leader")
    both_directions = stack(lit(2), node, other, other, node).alias("node", "other")
    edges = materialize(input_edges.select(*scope, both_directions).distinct(), "edges")
    initial_labels = edges.groupBy(*scope, node).agg(
        F.min(least(node, other)).alias("leader")
    )
    labels = materialize(initial_labels, "groups")
    # Send each new label to the node, which records its previous leader, and to that leader.
    recipients = stack(lit(2), node, leader, leader, lit(None)).alias("node", "before")
    while True:
        leader_edges = labels.select(*scope, node, leader.alias("other"))
        neighbour_labels = labels.select(
            *scope, node.alias("other"), leader.alias("news")
        )
        min_labels = (
            edges.unionByName(leader_edges)
            .join(neighbour_labels, [*scope, "other"])
            .groupBy(*scope, node)
            .agg(F.min("news").alias("news"))
        )
        updated_labels = (
            min_labels.join(labels, [*scope, "node"])
            .select(*scope, "news", recipients)
            .groupBy(*scope, node)
            .agg(F.min("news").alias("leader"), F.min("before").alias("before"))
        )
        labels = materialize(updated_labels, "groups")
        if labels.filter(leader != col("before")).isEmpty():
            return labels.drop("before")
