"""Iterative graph operators. They converge in few iterations even on long chains, and materialise after each one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.scratch import materialise


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, so a chain of n edges
    takes log2(n) iterations. A node leaves the join once its ancestor is found to have no parent.
    """
    initial_state = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("done"),
    )
    state = materialise(initial_state)
    while not (pending := state.filter(~F.col("done"))).isEmpty():
        ancestors = state.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("above"),
        )
        joined = KeyGroups.measure(["root"], pending).join(pending, ancestors, "left")
        updated = joined.select(
            "node",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.done", F.lit(True)).alias("done"),
        )
        state = materialise(updated.unionByName(state.filter("done")))
    return state.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``node``, ``neighbour``) with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. The number
    of edges never grows. Self-loops are ignored.

    The centre of a large star is a hot key by design, so its neighbours are aggregated map-side,
    materialised and joined back with a plain shuffle on both sides, which lets Spark split skewed partitions.
    """
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    endpoint_cols = ("node", "neighbour")
    oriented_edges = materialise(
        non_loop_edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("neighbour"),
        )
    )
    while not _is_star_forest(
        neighbour_ranges := _compute_neighbour_ranges(_symmetrise_edges(oriented_edges))
    ):
        oriented_edges = materialise(
            _small_star(materialise(_large_star(oriented_edges, neighbour_ranges)))
        )
    return neighbour_ranges.select("node", F.least("node", "low").alias("component"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _compute_neighbour_ranges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.groupBy("node").agg(
            F.min("neighbour").alias("low"), F.max("neighbour").alias("high")
        )
    )


def _large_star(oriented_edges: DataFrame, neighbour_ranges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = neighbour_ranges.select(
        F.col("node").alias("neighbour"), F.least("node", "low").alias("least")
    )
    return (
        oriented_edges.join(min_nodes, "neighbour")
        .select("node", F.col("least").alias("neighbour"))
        .distinct()
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_ranges = oriented_edges.join(_compute_neighbour_ranges(oriented_edges), "node")
    source_node = F.when(F.col("neighbour") == F.col("low"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return with_ranges.select(
        source_node.alias("node"), F.col("low").alias("neighbour")
    )


def _is_star_forest(neighbour_ranges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    return neighbour_ranges.filter(
        (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
    ).isEmpty()
