"""Approximate nearest neighbor search for donors: non-suspect segments with daily speeds similar to a suspect one.

Comparing every query (suspect segment) with every donor would be quadratic. Instead, hierarchical k-means
splits the donors into cells until none exceeds the size limit. Each query probes its nearest cells at each
level and computes exact distances only within its leaf cells, so its cost grows only with the tree depth.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions.speeds import DECIMALS
from speedmend.keys import SEGMENT
from speedmend.models.vectors import daily_vectors, distance
from speedmend.operators.lookup import Lookup
from speedmend.operators.screening import screen_profiles
from speedmend.settings import DEFAULTS, ScreeningThresholds
from speedmend.workspace import materialize

_QUERIES_PER_TASK = 2000
_MATCH_SCHEMA = "tilegroup bigint, segid bigint, donor_tilegroup bigint, donor_segid bigint, distance double"


@dataclass(frozen=True)
class DonorSearch:
    """Parameters for finding `donors` matches per query in its `probes` nearest cells of at most `cell_size` donors.

    More probes or larger cells improve recall at the cost of runtime. Each cell is split into up to `fanout`
    subcells using `kmeans_steps` iterations over all its donors.
    """

    donors: int = 5
    probes: int = 8
    cell_size: int = 512
    fanout: int = 16
    kmeans_steps: int = 3

    def __post_init__(self) -> None:
        if self.probes < self.donors or self.fanout < 2:
            raise ValueError(
                "probes must be at least the number of donors, and fanout at least 2"
            )
        if self.donors * (self.donors + 1) >= self.cell_size:
            raise ValueError(
                "a cell must be larger than the set of equal vectors that is kept"
            )


def _limit_duplicate_vectors(donors: DataFrame, k: int) -> DataFrame:
    """Cap donors with identical vectors at the number any query could need, since clustering cannot separate them."""
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("segid"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector", "segid").orderBy("tilegroup")
    )
    return (
        donors.withColumn("rank", id_rank)
        .where(F.col("rank") <= k + 1)
        .withColumn("rank", duplicate_rank)
        .where(F.col("rank") <= k)
        .drop("rank")
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = left - right[0], right - right[0]
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _build_centre_lookup(subcells: DataFrame) -> Lookup:
    return Lookup.of(
        subcells.groupBy("cell").agg(
            F.sort_array(F.collect_list("centre")).alias("centres")
        ),
        ["cell"],
    )


def _assign_nearest_centre(donors: DataFrame, centres: Lookup) -> DataFrame:
    def build_candidate(centre: Column, index: Column) -> Column:
        return F.struct(distance("vector", centre).alias("gap"), index.alias("part"))

    nearest = F.array_min(F.transform("centres", build_candidate))
    return centres.join_skewed(donors).select(
        "cell", "vector", F.inline(F.array(nearest))
    )


def _fit_subcell_centres(
    donors: DataFrame, cells: Lookup, search: DonorSearch
) -> Lookup:
    """Fit the subcell `centres` of each cell by running k-means over all its donors.

    Each final centre is snapped to its nearest donor so that no subcell is empty.
    """
    donors = donors.select("cell", "vector")
    vector_hash = F.xxhash64("cell", "vector")
    num_subcells = F.least(
        F.lit(search.fanout), F.ceil(2 * F.col("count") / search.cell_size) + 1
    )
    buckets = cells.join_skewed(donors).groupBy(
        "cell", F.pmod(vector_hash, num_subcells)
    )
    centres = _build_centre_lookup(
        buckets.agg(F.min_by("vector", vector_hash).alias("centre"))
    )
    for _ in range(search.kmeans_steps):
        speeds = _assign_nearest_centre(donors, centres).select(
            "cell", "part", F.posexplode("vector").alias("hour", "mph")
        )
        means = (
            speeds.groupBy("cell", "part", "hour")
            .agg(F.avg("mph").alias("mph"))
            .groupBy("cell", "part")
        )
        centres = _build_centre_lookup(
            means.agg(
                F.sort_array(F.collect_list(F.struct("hour", "mph"))).mph.alias(
                    "centre"
                )
            )
        )
    nearest_donor = F.min(F.struct("gap", "vector")).vector.alias("centre")
    return _build_centre_lookup(
        _assign_nearest_centre(donors, centres)
        .groupBy("cell", "part")
        .agg(nearest_donor)
    )


def _assign_subcells(points: DataFrame, centres: Lookup) -> DataFrame:
    """Assign each point in a split cell to its `reach` nearest subcells, with the distance to each centre in `gap`."""
    subcells = F.transform(
        "centres",
        lambda centre, index: F.struct(
            distance("vector", centre).alias("gap"),
            F.concat_ws("/", "cell", index).alias("cell"),
        ),
    )
    nearest = F.coalesce(
        F.slice(F.sort_array(subcells), 1, "reach"), F.array(F.struct("gap", "cell"))
    )
    return centres.join_skewed(points, "left").select(
        *SEGMENT, "suspect", "vector", "reach", F.inline(nearest)
    )


def _assign_cells(points: DataFrame, search: DonorSearch) -> DataFrame:
    """Assign each donor to one cell and each query to its nearest cells, splitting the root and oversized cells."""
    cell_rank = F.row_number().over(Window.partitionBy(SEGMENT).orderBy("gap", "cell"))
    points = materialize(points.withColumns({"gap": F.lit(0.0), "cell": F.lit("")}))
    while True:
        donors = points.where("NOT suspect")
        to_split = Lookup.of(
            donors.groupBy("cell")
            .count()
            .where(f"cell = '' OR count > {search.cell_size}"),
            ["cell"],
        )
        if to_split.rows.isEmpty():
            return points
        ranked = _assign_subcells(
            points, _fit_subcell_centres(donors, to_split, search)
        ).withColumn("nearness", cell_rank)
        points = materialize(ranked.where("nearness <= reach").drop("nearness"))


def _nearest_in_cells(points: DataFrame, k: int) -> DataFrame:
    """Find each query's `k` nearest donors in each of its cells. Cells with many queries are split across tasks."""

    def match_donors(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["suspect"]]
        donors = pdf[~pdf["suspect"]].sort_values(SEGMENT)
        query_vecs = np.stack(queries["vector"])
        donor_vecs = np.stack(donors["vector"])
        sq_distances = _squared_distances(query_vecs, donor_vecs)
        sq_distances[
            queries["segid"].to_numpy()[:, None] == donors["segid"].to_numpy()
        ] = np.inf
        top_k = np.argpartition(sq_distances, min(k, len(donors)) - 1, axis=1)[:, :k]
        query_idx = np.repeat(np.arange(len(queries)), top_k.shape[1])
        donor_idx = top_k.ravel()
        pairs = {name: queries[name].to_numpy()[query_idx] for name in SEGMENT}
        pairs |= {
            f"donor_{name}": donors[name].to_numpy()[donor_idx] for name in SEGMENT
        }
        return pd.DataFrame(
            pairs
            | {
                "distance": np.linalg.norm(
                    query_vecs[query_idx] - donor_vecs[donor_idx], axis=1
                )
            }
        )

    cells = points.groupBy("cell").agg(
        F.ceil(F.count_if("suspect") / _QUERIES_PER_TASK).alias("tasks"),
        F.every("suspect").alias("no_donors"),
    )
    task_counts = Lookup.of(
        cells.where("tasks > 0 AND NOT no_donors").drop("no_donors"), ["cell"]
    )
    query_task = F.array(F.pmod(F.xxhash64(*SEGMENT), "tasks"))
    all_tasks = F.sequence(F.lit(0), F.col("tasks") - 1)
    return (
        task_counts.join_skewed(points.drop("reach", "gap"))
        .withColumn(
            "task", F.explode(F.when(F.col("suspect"), query_task).otherwise(all_tasks))
        )
        .groupBy("cell", "task")
        .applyInPandas(match_donors, _MATCH_SCHEMA)
        .where("segid != donor_segid")
    )


def nearest_donors(
    vectors: DataFrame, search: DonorSearch = DonorSearch()
) -> DataFrame:
    """Return each `suspect` segment's approximate nearest donors with a different `segid`, and exact distances."""
    vectors = materialize(vectors.select(*SEGMENT, "suspect", "vector"))
    # Probe one extra cell per donor that shares the query's segid, so enough eligible donors are always found.
    same_id_count = (
        F.count_if(~F.col("suspect")).over(Window.partitionBy("segid")).cast("int")
    )
    queries = vectors.withColumn("reach", same_id_count + search.probes).where(
        "suspect"
    )
    donors = _limit_duplicate_vectors(
        vectors.where("NOT suspect"), search.donors
    ).withColumn("reach", F.lit(1))
    rank_window = Window.partitionBy(SEGMENT).orderBy(
        F.round("distance", DECIMALS), "donor_tilegroup", "donor_segid"
    )
    return (
        _nearest_in_cells(
            _assign_cells(queries.unionByName(donors), search), search.donors
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= search.donors)
        .select(*SEGMENT, "place", "donor_tilegroup", "donor_segid", "distance")
    )


def donors_for_candidates(
    profiles: DataFrame,
    thresholds: ScreeningThresholds = DEFAULTS.screen,
    search: DonorSearch = DonorSearch(),
) -> DataFrame:
    """Find donors for the segments flagged by screening. Segments missing a speed for any hour are excluded."""
    screened = screen_profiles(profiles, thresholds).select(*SEGMENT, "suspect")
    return nearest_donors(
        daily_vectors(profiles).join(screened.hint("merge"), SEGMENT), search
    )
