"""Connected components by randomised contraction.

Each step merges every node into the neighbour with the smallest hash and keeps the edges between different
merged nodes. A fresh hash per step shrinks any graph by a constant factor, so a chain of n nodes takes about
log2(n) steps, each cheaper than the one before (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Adjacency lists are never materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rxreach.operators.joins import join_lookup, join_by_size
from rxreach.scratch import fits_broadcast, stage


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Return ``node, label`` rows mapping each node to its merge target: itself or one of its neighbours."""
    # The first step orders by node id, which immediately collapses every star centred on its smallest node.
    priority = f"xxhash64({step}, other)" if step else "other"
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        .groupBy("node")
        .agg(expr(f"min_by(other, {priority}) AS label"))
    )


def _distinct_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(f"{a} <> {b}")
        .selectExpr(f"least({a}, {b}) AS a", f"greatest({a}, {b}) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for every node in the edge list ``a, b``, ignoring self-loops.

    Nodes are integers, and each component is identified by its smallest node id.
    """
    steps: list[tuple[DataFrame, int]] = []
    remaining = stage(_distinct_edges(edges, "a", "b"))
    while remaining.rows or not steps:
        # There are at most twice as many nodes as edges, which bounds the size of this step's labels.
        labels = _merge_targets(remaining.frame, len(steps))
        size = 2 * remaining.size_in_bytes
        if not fits_broadcast(edges.sparkSession, size):
            staged = stage(labels)
            labels, size = staged.frame, staged.size_in_bytes
        steps.append((labels, size))
        merged = remaining.frame
        for endpoint in ("a", "b"):
            merged = join_by_size(
                merged, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint], size
            )
        remaining = stage(_distinct_edges(merged, "new_a", "new_b"))

    final_labels, final_size = steps.pop()
    for labels, size in reversed(steps):
        joined = join_by_size(
            labels, final_labels.toDF("label", "later"), ["label"], final_size
        )
        final_labels = joined.selectExpr("node", "coalesce(later, label) AS label")
        final_size = size

    labelled = stage(final_labels).frame
    components = labelled.groupBy("label").agg(
        expr("min(node) AS component"), expr("count(*) AS component_size")
    )
    return join_lookup(labelled, components, ["label"]).drop("label")
