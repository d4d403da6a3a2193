"""A salted shuffle join for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.workspace import materialize

# Splits are hash partitioned, so several are needed per task to balance the load.
_SPLITS_PER_TASK = 4


def find_skewed_keys(
    fact_df: DataFrame, keys: Sequence[str], pieces: int, weight: Column | None = None
) -> DataFrame:
    """Return the `key_hash` and required number of `salts` for each key with more than 1 / `pieces` of the rows.

    For pre-aggregated input, `weight` gives the row count each record represents. Fewer than `pieces` keys can
    exceed the threshold, regardless of data size. Hashing ensures that null keys are counted too.
    """
    row_count = F.count("*") if weight is None else F.sum(weight)
    key_counts = fact_df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        row_count.alias("count")
    )
    rows_per_split = key_counts.select(F.sum("count") / pieces).scalar()
    num_salts = F.ceil(F.col("count") / rows_per_split).cast("int")
    return key_counts.select("key_hash", num_salts.alias("salts")).where("salts > 1")


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, left semi or left anti join, salting each key in proportion to its fact row count.

    Dimension rows are replicated only for skewed keys. The salt is derived from the input partition id, so even
    duplicate rows are distributed and task retries are deterministic. Counting the keys takes an extra scan of
    `fact_df`, unless `key_counts` provides the counts in an `observations` column.
    """
    num_splits = _SPLITS_PER_TASK * int(
        fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_keys = (
        find_skewed_keys(fact_df, keys, num_splits)
        if key_counts is None
        else find_skewed_keys(key_counts, keys, num_splits, key_counts.observations)
    )
    broadcast_keys = F.broadcast(materialize(skewed_keys))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_keys, F.xxhash64(*keys) == F.col("key_hash"), "left"
        ).drop("key_hash")

    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = (
        with_salt_count(fact_df)
        .withColumn("salt", F.spark_partition_id() % num_salts)
        .drop("salts")
    )
    replicated_df = (
        with_salt_count(dim_df)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )
