"""Mix data sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns the same fractional copy count to each of its documents. Rounding these independently
would miss the target due to sampling variance. Instead, word mass is randomly transferred between two documents at
a time so that one gets an integer copy count, preserving their total and both expected values. The other document
advances through a tree of small groups until only one document per source remains to be rounded.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.llm.columns import unique_column_name, word_count
from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize


def _null_safe_key(*columns: str) -> Column:
    """Hash the columns into a null-safe join key."""
    values = [F.col(column).cast("string") for column in columns]
    return F.unhex(F.md5(F.to_json(F.array(*values))))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count), materialized so that a mix scans the texts only once.

    Null texts have size 0. Rows with the same id and source, including nulls, are merged by summing their sizes.
    """
    row_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last.

    Sources can have high cardinality (e.g. one per host), so they are numbered within range partitions and only one
    count per partition is collected to the driver.
    """
    order = F.asc_nulls_last("source")
    partitioned = sizes.select("source").distinct().repartitionByRange(order)
    # Range boundaries are sampled and may change on recomputation, so materialize before counting.
    sources = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    counts = dict(sources.groupBy("range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    partition_offset = F.lit([offset % len(cycle) for offset in offsets])[
        F.col("range")
    ]
    index = (
        partition_offset
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return sources.select(
        "source",
        F.lit([float(weight) for weight in cycle])[index % len(cycle)].alias("weight"),
    )


def _source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count, iteratively redistributing any excess over a source's capacity."""
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    max_weights = weights.groupBy(_null_safe_key("source").alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_copies)
    sources = materialize(totals.join(max_weights, "source_key", "left"))

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        new_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            ).drop("weight")
        words_per_weight = new_words_per_weight


def pivotal_sample(
    sizes: list[int], probabilities: list[float], draws: list[float]
) -> list[float]:
    """Transfer mass between inclusion probabilities in (0, 1) until at most one is fractional.

    `draws` are uniform random values in [0, 1). Preserves both the size-weighted sum of the probabilities and the
    expected value of each one.
    """
    probabilities, pivot = list(probabilities), None
    for current, draw in enumerate(draws):
        if pivot is None:
            pivot = current
            continue
        headroom = {i: (1 - probabilities[i]) * sizes[i] for i in (pivot, current)}
        mass = {i: probabilities[i] * sizes[i] for i in (pivot, current)}
        to_pivot = min(headroom[pivot], mass[current])
        to_current = min(headroom[current], mass[pivot])
        recipient, donor = (
            (pivot, current)
            if draw * (to_pivot + to_current) < to_current
            else (current, pivot)
        )
        transferred = min(headroom[recipient], mass[donor])
        probabilities[recipient] = (
            1 - (headroom[recipient] - transferred) / sizes[recipient]
        )
        probabilities[donor] = (mass[donor] - transferred) / sizes[donor]
        pivot = next((i for i in (recipient, donor) if 0 < probabilities[i] < 1), None)
    return probabilities


def _sample_hierarchically(
    candidates: DataFrame, levels: int, fan_in: int, seed: int
) -> DataFrame:
    """Round `share` to 0 or 1 for all but at most one row per source.

    At each tree level, every group passes at most one fractional row to the next level.
    """

    def round_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        entropy = [seed, group["groups"][0].as_py(), group["draw"][0].as_py()]
        draws = np.random.default_rng([part % 2**64 for part in entropy]).random(
            len(group)
        )
        rounded = pivotal_sample(
            group["size"].to_pylist(), group["share"].to_pylist(), draws.tolist()
        )
        return group.set_column(
            group.column_names.index("share"), "share", pa.array(rounded, pa.float64())
        )

    is_fractional = (F.col("share") > 0) & (F.col("share") < 1)
    rounded_dfs = []
    for _ in range(levels):
        rounded_dfs.append(candidates.where(~is_fractional))
        pending = candidates.where(is_fractional).withColumn(
            "groups", F.ceil(F.col("groups") / fan_in)
        )
        pending = pending.withColumn("node", F.pmod("node", "groups"))
        candidates = materialize(
            pending.groupBy("source", "node").applyInArrow(round_group, pending.schema)
        )
    return reduce(DataFrame.unionByName, rounded_dfs, candidates)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute a copy count per `document_sizes` row so that source word counts follow `weights` (source, weight).

    The total target is `budget` times the corpus word count, with each source capped at `max_copies` times its size.
    Returns `doc_id`, `source`, `size`, `source_size`, the source's `target` and `copies`. The document left at the
    root of a source's tree is rounded to the nearest copy count, so the source misses its target by at most half
    that document's size. Groups hold about `fan_in` rows regardless of source size. The result is deterministic for
    the same rows and seed.

    Null is treated as a regular source. Sources without a positive weight and documents without words get no copies.
    If a source has multiple weights, the maximum is used. Empty input gives empty output. Other columns are ignored.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "a mix needs a budget of 0 or more, max_copies of 1 or more and a fan_in of 2 or more"
        )
    sizes = sizes.select(
        "doc_id", "source", "size", _null_safe_key("source").alias("source_key")
    )
    targets = Lookup.of_kept(
        _source_targets(sizes, weights, budget, max_copies), ["source_key"]
    )
    num_groups = targets.rows.agg(F.max("documents")).first()[0] or 0
    levels = 0
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        levels = levels + 1

    output_columns = ["doc_id", "source", "size", "source_size", "target"]
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    doc_hash = F.xxhash64(F.lit(seed), _null_safe_key("doc_id", "source"))
    candidates = targets.join_skewed(sizes).select(
        *output_columns,
        (sampling_rate - F.floor(sampling_rate)).alias("share"),
        doc_hash.alias("draw"),
        doc_hash.alias("node"),
        F.col("documents").alias("groups"),
    )
    copies = (F.floor(sampling_rate) + F.round("share")).cast("int")
    return _sample_hierarchically(candidates, levels, fan_in, seed).select(
        *output_columns, copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document row by its copy count in `plan`, leaving all columns unchanged."""
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "copy")
    )
    copy_counts = plan.where("copies > 0").select(
        _null_safe_key("doc_id", "source").alias(key_col),
        F.col("copies").alias(copies_col),
    )
    sampled = Lookup.of(copy_counts, [key_col]).join(
        docs.withColumn(key_col, _null_safe_key("doc_id", "source"))
    )
    return sampled.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col, index_col)
