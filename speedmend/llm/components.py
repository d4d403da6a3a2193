"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_high") * F.count("*")).alias("edges"))
        .where("edges > 1")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbor_df = edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined_df = Lookup.of(
        min_neighbor_df.withColumnRenamed("node", "low"), ["low"]
    ).join_skewed(edges_df, "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    min_neighbor_lookup = Lookup.of(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return min_neighbor_lookup.join_skewed(edges_df).select(
        high.alias("high"), F.col("least").alias("low")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its component's minimum ID (`smallest`), omitting self-mappings.

    Converges in a logarithmic number of iterations and never collects a whole component or adjacency list.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    edges_df = materialize(oriented_df.where("high != low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.toDF("id", "smallest")
