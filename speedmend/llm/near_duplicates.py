"""Near-duplicate detection and removal using a Jaccard similarity self-join on word n-grams.

Texts with identical shingle sets are deduplicated first. Chosen Path search then assigns the sets to candidate
regions, and each region is searched by brute force in tiles of bounded size: MinHash sketches filter the candidates,
which are then verified exactly on all shingles. Each pair is assigned to a single tile in the first region its sets
share, so a tile can return link counts and a spanning forest without materializing pairs. Large groups of
near-identical sets are resolved as cliques up front and only need comparing with sets outside their clique.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import limit_batch_bytes, flatten_lists, utf8_bytes
from speedmend.llm.chosen_paths import JoinSettings, candidate_regions
from speedmend.llm.cliques import clique_links, find_cliques
from speedmend.llm.columns import unique_column_name
from speedmend.llm.components import connected_components
from speedmend.llm.shingles import (
    SKETCH_TOKEN,
    SKETCH_TOKENS,
    pairwise_intersection_sizes,
    minhash_sketch,
    with_shingles,
)
from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize

_TILE_KEY = ["region", "first_block", "second_block"]
_BLOCK_KEY = [*_TILE_KEY, "block"]
_MEMBER_COLUMNS = ["id", "fingerprint", "copies", "regions", "clique"]
# Extra false negatives allowed from sketch filtering, as a fraction of the false negative budget (1 - recall).
_SCREENING_MISS_RATE = 0.01
_ROUNDING_TOLERANCE = 1e-12


def _min_sketch_matches(settings: JoinSettings) -> int:
    """Return the number of matching sketch tokens that a pair at the threshold reaches with high probability."""
    n, p = SKETCH_TOKENS, settings.threshold
    binomial_cdf = accumulate(
        math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
    )
    return sum(
        probability <= _SCREENING_MISS_RATE * (1 - settings.recall)
        for probability in binomial_cdf
    )


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of this tile's row pairs: those across its two blocks that share no clique or earlier region."""
    region, first_block, second_block = (tile[name][0].as_py() for name in _TILE_KEY)
    sides = (
        np.arange(len(tile))
        if first_block == second_block
        else tile["block"].to_numpy()
    )
    regions, lengths = flatten_lists(tile["regions"])
    row_idx = np.repeat(np.arange(len(tile)), lengths)
    is_earlier = regions < region
    cliques = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy()
    same_clique = (cliques[:, None] == cliques) & in_clique & in_clique[:, None]
    return (
        (sides[:, None] != sides)
        & ~same_clique
        & (
            pairwise_intersection_sizes(
                regions[is_earlier], row_idx[is_earlier], len(tile)
            )
            == 0
        )
    )


def _filter_by_sketch(tile: pa.Table, min_matches: int) -> pa.Table:
    """Keep rows that belong to a pair with at least `min_matches` matching sketch tokens."""
    sketches = (
        utf8_bytes(tile["sketch"].combine_chunks())[0]
        .view(SKETCH_TOKEN)
        .reshape(len(tile), SKETCH_TOKENS)
    )
    is_candidate = np.zeros(len(tile), bool)
    for row, pair_mask in enumerate(_tile_pair_mask(tile)):
        if not is_candidate[row] and pair_mask.any():
            is_similar = pair_mask & (
                (sketches == sketches[row]).sum(axis=1, dtype=np.uint8) >= min_matches
            )
            is_candidate |= is_similar
            is_candidate[row] = is_similar.any()
    return tile.select(_BLOCK_KEY + _MEMBER_COLUMNS).filter(is_candidate)


def _verify_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's pairs using exact Jaccard similarity.

    For each linked set, returns its `id`, the minimum id in its component (`root`) and the number of documents it
    links to (`links`).
    """
    ids, first_rows = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(first_rows)
    shingles, sizes = flatten_lists(tile["shingles"])
    overlap = pairwise_intersection_sizes(
        shingles, np.repeat(np.arange(len(ids), dtype=np.int32), sizes), len(ids)
    )
    adjacency = _tile_pair_mask(tile) & (
        overlap
        >= (threshold - _ROUNDING_TOLERANCE) * (sizes[:, None] + sizes - overlap)
    )
    roots, new_roots = None, np.arange(len(ids))
    while not np.array_equal(roots, new_roots):
        roots = new_roots
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        new_roots = new_roots[new_roots]
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per member and tile. Regions are split into blocks (usually one), and a tile is a block pair.

    A large region's largest clique gets dedicated trailing blocks, which are not paired with each other.
    """
    region_members = members.withColumn("region", F.explode("regions"))
    loads = region_members.groupBy("region", "clique").agg(
        F.sum(settings.block_share()).alias("load")
    )
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("load", "clique")))
    clique_load = F.coalesce(largest_clique.load, F.lit(0))
    layouts = loads.groupBy("region").agg(
        largest_clique.clique.alias("main_clique"),
        F.ceil(F.sum("load") - clique_load).cast("long").alias("open_blocks"),
        F.ceil(clique_load).cast("long").alias("clique_blocks"),
    )
    layout_overrides = Lookup.of(
        layouts.where("open_blocks != 1 OR clique_blocks > 1"), ["region"]
    )
    block_expr = "IF(clique = main_clique, open_blocks + pmod(xxhash64(id), clique_blocks), pmod(xxhash64(id), open_blocks))"
    num_paired_expr = (
        "IF(clique = main_clique, open_blocks, open_blocks + clique_blocks)"
    )
    return (
        layout_overrides.join_skewed(region_members, "left")
        .fillna({"open_blocks": 1, "clique_blocks": 0})
        .where("open_blocks > 0")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(sequence(0, {num_paired_expr} - 1)) AS other",
        )
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .select(*_BLOCK_KEY, *_MEMBER_COLUMNS, "sketch")
    )


def _tile_links(
    texts: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Run `_verify_pairs` on all tiles, recomputing shingles only for texts that pass the sketch filter."""
    tiles = _assign_tiles(members, settings)
    min_matches = _min_sketch_matches(settings)
    threshold = settings.threshold
    candidates = tiles.groupBy(_TILE_KEY).applyInArrow(
        lambda tile: _filter_by_sketch(tile, min_matches), tiles.schema[:-1]
    )
    lookup = Lookup.of(
        candidates.groupBy(_MEMBER_COLUMNS).agg(
            F.collect_list(F.array(*_BLOCK_KEY)).alias("places")
        ),
        ["id"],
    )
    shingled = with_shingles(lookup.join_few(texts), settings.shingle_words).withColumn(
        "place", F.explode("places")
    )
    block_columns = [F.col("place")[i].alias(name) for i, name in enumerate(_BLOCK_KEY)]
    tile_groups = shingled.select(*block_columns, *_MEMBER_COLUMNS, "shingles").groupBy(
        _TILE_KEY
    )
    return tile_groups.applyInArrow(
        lambda tile: _verify_pairs(tile, threshold), "id long, root long, links long"
    )


def _links(
    texts: DataFrame, distinct_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edges from each `id` to a `root` in its class, with partial `links` counts that sum to the id's total."""
    members = materialize(
        Lookup.of(candidate_regions(distinct_sets, settings), ["id"]).join_few(
            distinct_sets
        )
    )
    if (cliques := find_cliques(texts, members, settings)) is None:
        return materialize(
            _tile_links(
                texts, members.withColumn("clique", F.lit(None).cast("long")), settings
            )
        )
    members = materialize(cliques.select("clique").join(members, "left"))
    return materialize(
        _tile_links(texts, members, settings).union(clique_links(cliques))
    )


def similarity_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning `class_id`, `n_links` and `n_rows` for each integer key.

    `n_links` counts the other documents, including exact duplicates, whose full-text similarity is at or above the
    threshold. Every link is verified exactly. `class_id` is the smallest key in the connected component, and `n_rows`
    is the number of input rows with the key. Words are split on ASCII whitespace and compared without normalization.

    A text shorter than the shingle size forms a single shingle. Null or blank texts have no links. Rows with the same
    key are treated as one document; if their texts differ, one is chosen by hash. Rows with a null key are dropped.
    Empty input gives empty output. Other columns are ignored.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    ).where("id IS NOT NULL")
    sketches = texts.select(
        "id", minhash_sketch("text", settings.shingle_words).alias("set")
    )
    documents = sketches.groupBy("id").agg(
        F.max("set").alias("set"), F.count("*").alias("n_rows")
    )
    documents = materialize(documents.select("id", "n_rows", "set.*"))
    grouped_by_set = documents.where("size > 0").groupBy(
        "fingerprint", "size", "sketch", "low_bits", "high_bits"
    )
    distinct_sets = materialize(
        grouped_by_set.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    links = _links(texts, distinct_sets, settings)
    links_and_roots = links.select("id", "links").unionByName(
        connected_components(links.select("id", "root")), True
    )
    totals = links_and_roots.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("smallest").alias("smallest")
    )
    classes = distinct_sets.join(totals, "id", "left").select(
        "fingerprint",
        F.coalesce("smallest", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    docs_with_class = Lookup.of(
        classes.where("n_links > 0"), ["fingerprint"]
    ).join_skewed(documents, "left")
    return docs_with_class.select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest key in each class from `similarity_classes`.

    If multiple rows share that key, the one whose text sorts first is kept, with ties broken by the row's string
    representation. Rows with a null key or no words are never treated as near-duplicates. All columns are preserved
    and may have any name and type.
    """
    classes = similarity_classes(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")), settings, "id"
    )
    keep_col = unique_column_name(docs, "stays")
    duplicates = classes.where("id != class_id OR n_rows > 1").selectExpr(
        "id", "id = class_id"
    )
    keep_flags = Lookup.of(duplicates.toDF(key, keep_col), [key])
    flagged = keep_flags.join_few(docs, "left")
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    unique_rows = flagged.where(F.col(keep_col).isNull()).select(columns)
    if keep_flags.rows.where(keep_col).isEmpty():
        return unique_rows
    # Compare rows as strings because Spark cannot order structs that contain a map.
    min_row = F.min_by(
        F.struct(columns), F.struct(text, F.struct(columns).cast("string"))
    )
    deduplicated = flagged.where(keep_col).groupBy(key).agg(min_row.alias(keep_col))
    return unique_rows.union(deduplicated.select(f"{keep_col}.*"))
