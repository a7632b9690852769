"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridmarket.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    salted_lookup_join,
    measure,
)


def connected_components(
    edges: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Label each ``vertex`` of a two-column edge list with its ``component``.

    The component ID is its minimum vertex, which has no row of its own in the output.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    graph = measure(oriented_edges.distinct())
    while not _is_star_forest(graph.rows):
        # Each lookup table has at most one row per edge, so the graph's size is an upper bound.
        use_broadcast = graph.n_bytes <= broadcast_limit
        graph = measure(
            _small_star(_large_star(graph.rows, use_broadcast), use_broadcast)
        )
    return graph.rows.toDF("vertex", "component")


def _with_min_neighbour(
    edges: DataFrame, vertex_col: str, use_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of ``vertex_col``, or null if it has none."""
    min_neighbours = (
        edges.groupBy(col("high").alias("vertex"))
        .agg(F.min("low"))
        .toDF(vertex_col, "lowest")
    )
    if use_broadcast:
        return edges.join(broadcast(min_neighbours), vertex_col, "left")
    return salted_lookup_join(
        edges, min_neighbours, [vertex_col], spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Reconnect each vertex's higher neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "low", use_broadcast)
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each vertex and its lower neighbours to the minimum of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(edges, "high", use_broadcast)
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower neighbour has degree 1."""
    degrees = (
        edges.select(posexplode(array("high", "low")).alias("end", "vertex"))
        .groupBy("vertex")
        .agg(count("*").alias("degree"), bool_or(col("end") == 0).alias("has_lower"))
    )
    return degrees.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
