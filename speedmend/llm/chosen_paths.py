"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket is split by the tokens at sampled MinHash sketch positions, so
the collision probability of two sets is a power of their similarity. A bucket becomes a leaf, searched by brute
force, once it is small or its members are so similar that further splitting would only reduce recall.
Runs are repeated for each set until its probability of colliding with any given similar set reaches the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.llm.shingles import SKETCH_TOKEN, SKETCH_TOKENS
from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize

_TOKENS_PER_SPLIT = 3
# An oversized bucket is not split if the similarity of two random members reaches this fraction of the threshold.
_SIMILAR_FRACTION = 0.8
# Multiplier on the run count required for shallow paths, so a few deep paths do not trigger another wave of runs.
_RUN_SAFETY_FACTOR = 4 / 3
_PASSTHROUGH_COLUMNS = ["id", "sketch", "low_bits", "high_bits"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts match if their `shingle_words`-word shingle sets have Jaccard >= `threshold`.

    `recall` is the probability of finding a pair at the threshold; it rises steeply above it. Buckets of up to
    `leaf_sets` sets are not split. Brute force uses blocks of about `block_sets` sets or `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_sets: int = 250
    block_sets: int = 256
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.1 to 1, and the recall between 0 and 1"
            )
        if (
            min(
                self.shingle_words, self.leaf_sets, self.block_sets, self.block_shingles
            )
            < 1
        ):
            raise ValueError("shingles, leaves and blocks must have a positive size")

    def block_share(self) -> Column:
        """Return the fraction of a block used by a set of this `size`, as a decimal so sums are order-independent."""
        shingle_fraction = F.least(F.col("size") / self.block_shingles, F.lit(1))
        return F.greatest(F.lit(1 / self.block_sets), shingle_fraction).cast(
            "decimal(8, 7)"
        )

    def log_miss(self, depth: int) -> float:
        """Return the log probability that a pair at the threshold is separated within `depth` splits.

        All runs sample the same sketch, so its similarity is assumed to be one standard error below the threshold.
        """
        similarity = self.threshold - math.sqrt(
            self.threshold * (1 - self.threshold) / SKETCH_TOKENS
        )
        return math.log(max(1 - similarity ** (_TOKENS_PER_SPLIT * depth), 1e-12))


def _child_bucket() -> Column:
    positions = [
        F.pmod(F.xxhash64("bucket", F.lit(i)), F.lit(SKETCH_TOKENS))
        for i in range(_TOKENS_PER_SPLIT)
    ]
    width = SKETCH_TOKEN.itemsize
    return F.xxhash64(
        "bucket",
        *[
            F.substring("sketch", (pos * width + 1).cast("int"), width)
            for pos in positions
        ],
    )


def _find_oversized_buckets(paths_df: DataFrame, settings: JoinSettings) -> Lookup:
    """Return buckets above the leaf size, with their minimum ID as `region` and an `alike` flag for similar members.

    Estimating similarity from a random pair keeps the expected brute-force cost proportional to the similar pair count.
    """
    sample_key = F.hash("id", "bucket")
    bit_diffs = [
        F.min_by(bits, sample_key).bitwiseXOR(F.max_by(bits, sample_key))
        for bits in ("low_bits", "high_bits")
    ]
    similarity = 1 - 2 * sum(map(F.bit_count, bit_diffs)) / SKETCH_TOKENS
    buckets_df = paths_df.groupBy("bucket").agg(
        F.count("*").alias("sets"),
        F.min("id").alias("region"),
        (similarity >= _SIMILAR_FRACTION * settings.threshold).alias("alike"),
    )
    return Lookup.of(
        buckets_df.where(F.col("sets") > settings.leaf_sets).drop("sets"), ["bucket"]
    )


def _run_wave(
    sets_df: DataFrame, runs: range, settings: JoinSettings
) -> tuple[list[DataFrame], DataFrame | None]:
    """Assign each set to a leaf in every run. Return the leaf assignments and the sets that need more runs."""
    roots = F.array(*[F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in runs])
    paths_df = sets_df.select(
        *_PASSTHROUGH_COLUMNS, "log_miss", F.explode(roots).alias("bucket")
    )
    leaf_dfs, deep_path_dfs = [], []
    for depth in count(1):
        paths_df = paths_df.withColumn("bucket", _child_bucket())
        oversized_buckets = _find_oversized_buckets(paths_df, settings)
        flagged_df = oversized_buckets.join_few(paths_df, "left", skewed=True)
        leaf_dfs.append(
            flagged_df.where("alike IS NOT FALSE").select("id", "bucket", "region")
        )
        if oversized_buckets.rows.where("NOT alike").isEmpty():
            break
        paths_df = materialize(flagged_df.where("NOT alike").drop("region", "alike"))
        deep_path_dfs.append(
            paths_df.withColumn(
                "loss", F.lit(settings.log_miss(depth + 1) - settings.log_miss(depth))
            )
        )
    if not deep_path_dfs:
        return leaf_dfs, None
    log_miss = F.max("log_miss") + len(runs) * settings.log_miss(1) + F.sum("loss")
    log_miss_df = (
        reduce(DataFrame.union, deep_path_dfs)
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(log_miss.alias("log_miss"))
    )
    pending_df = materialize(
        log_miss_df.where(F.col("log_miss") > math.log(1 - settings.recall))
    )
    return leaf_dfs, None if pending_df.isEmpty() else pending_df


def candidate_regions(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the `id` and `regions` of each sketched set that shares a leaf with another set.

    A region is the union of all leaves with the same minimum ID, and is keyed by that ID. Near duplicates collide
    in most runs, so merging their leaves means each group is searched only about once.
    """
    runs_per_wave = math.ceil(
        _RUN_SAFETY_FACTOR * math.log(1 - settings.recall) / settings.log_miss(1)
    )
    leaf_dfs = []
    pending_df = sets_df.withColumn("log_miss", F.lit(0.0))
    next_run = 0
    while pending_df is not None:
        new_leaf_dfs, pending_df = _run_wave(
            pending_df, range(next_run, next_run + runs_per_wave), settings
        )
        leaf_dfs = leaf_dfs + new_leaf_dfs
        next_run = next_run + runs_per_wave

    leaves_df = reduce(DataFrame.union, leaf_dfs)
    small_leaves_df = (
        leaves_df.where("region IS NULL")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_list("id").alias("ids"))
    )
    collisions_df = small_leaves_df.where(F.size("ids") > 1).select(
        F.array_min("ids").alias("region"), "ids"
    )
    members_df = collisions_df.select(F.explode("ids").alias("id"), "region").union(
        leaves_df.select("id", "region").dropna()
    )
    return members_df.groupBy("id").agg(F.collect_set("region").alias("regions"))
