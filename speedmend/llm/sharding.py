"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.llm.columns import let, unique_column_name
from speedmend.operators.lookup import Lookup

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(n_shards) jumps. Exceeding this limit has a probability below 1e-50 and raises an error.
_MAX_JUMPS = 128
_LIMB_BITS = 22
_LIMB_MASK = (1 << _LIMB_BITS) - 1
_RANGES_PER_TASK = 16


def _next_random(state: Column) -> Column:
    """Compute (state * _LCG_MULTIPLIER + 1) mod 2**64, using three limbs because ANSI mode raises on overflow."""
    limbs = [
        F.shiftrightunsigned(state, _LIMB_BITS * limb_idx).bitwiseAND(_LIMB_MASK)
        for limb_idx in range(3)
    ]
    multiplier_limbs = [
        (_LCG_MULTIPLIER >> _LIMB_BITS * limb_idx) & _LIMB_MASK for limb_idx in range(3)
    ]
    result, carry = F.lit(0).cast("long"), F.lit(1)
    for limb_idx in range(3):
        total = sum(
            (limbs[i] * multiplier_limbs[limb_idx - i] for i in range(limb_idx + 1)),
            carry,
        )
        result = result.bitwiseOR(
            F.shiftleft(total.bitwiseAND(_LIMB_MASK), _LIMB_BITS * limb_idx)
        )
        carry = F.shiftright(total, _LIMB_BITS)
    return result


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit key.

    Adding a shard moves a proportional share of keys to the new shard and none between existing shards.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(shard: Column, random: Column) -> Column:
        scale = F.lit(float(2**31)) / (F.shiftrightunsigned(random, 33) + 1)
        return make_state(random, shard, F.floor((shard + 1) * scale))

    def advance(state: Column, _: Column) -> Column:
        next_state = let(
            _next_random(state.random), lambda random: jump(state.target, random)
        )
        return F.when(state.target < n_shards, next_state).otherwise(state)

    def get_final_shard(state: Column) -> Column:
        return F.when(
            state.target < n_shards, F.raise_error("a key needs more jumps")
        ).otherwise(state.shard)

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps, make_state(key.cast("long"), zero, zero), advance, get_final_shard
    ).cast("int")


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id's type keeps its shard."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", row_id: str | None = None
) -> DataFrame:
    """Assign each row a `shard` and a contiguous 0-based `slot` within it, in deterministic pseudo-random order.

    To avoid numbering a whole shard in one task, the sort order is partitioned into ranges. A key-only scan counts
    the rows per range, and each range is then numbered from its own offset. For skewed keys, such as when sharding
    by source, pass a `row_id`: it then determines the order, which spreads a hot key across all ranges of its shard.

    Rows with the same `key` and `row_id` get adjacent slots in undefined order. Null is treated as a regular key,
    and no other columns affect the assignment. Empty input returns an empty result. Existing `shard` and `slot`
    columns are overwritten.
    """
    key_shard = shard_for_key(key, n_shards).cast("long")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(1, (n_partitions * _RANGES_PER_TASK // n_shards).bit_length())
    range_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "offset")
    sort_key = F.xxhash64(F.lit("slot"), F.col(row_id or key).cast("string"))
    leading_bits = F.shiftrightunsigned(sort_key, 64 - range_bits)
    bucketed_df = df.withColumn(
        range_col, F.shiftleft(key_shard, range_bits) + leading_bits
    )
    shard = F.shiftright(range_col, range_bits).cast("int")

    rows_before = F.sum("count").over(
        Window.partitionBy(shard).orderBy(range_col)
    ) - F.col("count")
    offsets = Lookup.of(
        bucketed_df.groupBy(range_col)
        .count()
        .select(range_col, rows_before.alias(offset_col)),
        [range_col],
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(range_col).orderBy(sort_key, key, row_id or key)
        )
        - 1
    )
    return (
        offsets.join(bucketed_df, "left")
        .withColumns({"shard": shard, "slot": slot})
        .drop(range_col, offset_col)
    )
