"""Detect large cliques of near duplicates without pairwise comparisons.

Given any set T, define a set's cost as the number of T's shingles it lacks plus t times its number of extra shingles.
Two sets that each cost at most (1 - t) / 2 * |T| have a Jaccard similarity of at least t. Using a group's majority
shingles as T resolves a group of any size in linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import flatten_lists
from speedmend.llm.chosen_paths import JoinSettings
from speedmend.llm.shingles import with_shingles
from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize


def _majority_shingles(block: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        flatten_lists(block["shingles"])[0], return_counts=True
    )
    return pa.table(
        {"clique": block["clique"][:1], "typical": [shingles[2 * counts > len(block)]]}
    )


def find_cliques(
    texts_df: DataFrame, members_df: DataFrame, settings: JoinSettings
) -> Lookup | None:
    """Return the `id`, `copies` and `clique` of each clique member, or None if no region exceeds one block.

    Each set is compared with the majority shingles of its largest region. These are computed from a single block,
    which only affects how many sets are resolved here: the rest fall back to exact comparison.
    """
    exploded_df = members_df.withColumn("region", F.explode("regions"))
    region_sizes_df = exploded_df.groupBy("region").agg(
        F.ceil(F.sum(settings.block_share())).cast("long").alias("blocks")
    )
    large_regions = Lookup.of(region_sizes_df.where("blocks > 1"), ["region"])
    if large_regions.rows.isEmpty():
        return None
    largest_region = F.max(F.struct("blocks", F.col("region").alias("clique"))).alias(
        "largest"
    )
    candidates_df = (
        large_regions.join_skewed(exploded_df)
        .groupBy("id", "fingerprint", "copies")
        .agg(largest_region)
    )
    candidate_lookup = Lookup.of(
        candidates_df.select("id", "fingerprint", "copies", "largest.*"), ["id"]
    )
    shingled_df = materialize(
        with_shingles(candidate_lookup.join_few(texts_df), settings.shingle_words)
    )
    first_blocks = shingled_df.where("pmod(xxhash64(id), blocks) = 0").groupBy("clique")
    majority_lookup = Lookup.of(
        first_blocks.applyInArrow(
            _majority_shingles, "clique long, typical array<long>"
        ),
        ["clique"],
    )

    overlap = F.size(F.array_intersect("shingles", "typical"))
    cost = (
        F.size("typical")
        + settings.threshold * F.size("shingles")
        - (1 + settings.threshold) * overlap
    )
    matched_df = majority_lookup.join_skewed(shingled_df).where(
        cost < (1 - settings.threshold) / 2 * F.size("typical")
    )
    return Lookup.of(matched_df.select("id", "copies", "clique").distinct(), ["id"])


def clique_links(cliques: Lookup) -> DataFrame:
    """Return each `id` with its clique's minimum ID (`root`) and the document count of its other sets (`links`)."""
    totals_df = cliques.rows.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("documents")
    )
    joined_df = Lookup.of(totals_df, ["clique"]).join_skewed(cliques.rows)
    return joined_df.selectExpr("id", "root", "documents - copies AS links")
