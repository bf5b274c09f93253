"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter,
the edge count never grows, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import lookup
from sensorlake.sources.scratch import materialise


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, files: int | None = None
) -> DataFrame:
    """Map each ``node`` in an edge list to the minimum node of its ``component``.

    Minimum nodes and isolated nodes are omitted and implicitly map to themselves. Edges are
    materialised after each iteration; ``files`` optionally sets the number of output files.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        *alias_columns(high=greatest(src_col, dst_col), low=least(src_col, dst_col))
    )
    edges = materialise(edges.distinct(), "links", files)
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "links", files)
    return edges.toDF("node", "component")


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    directions = [
        struct(*alias_columns(node=high, other=low)),
        struct(*alias_columns(node=low, other=high)),
    ]
    return edges.select(inline(array(*directions)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    by_node = _to_bidirectional_edges(edges).groupBy("node")
    degrees = by_node.agg(*alias_columns(degree=count("*"), lowest=F.min("other")))
    return degrees.filter("degree > 1 AND lowest < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = lookup(edges, min_neighbours, ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges, min_neighbours, ["high"])
    return joined_df.select(*alias_columns(high=new_high, low=col("lowest"))).distinct()
