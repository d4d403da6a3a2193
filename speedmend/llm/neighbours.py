"""Exact k-nearest-neighbour search by cosine similarity, as a block matrix join with int8 quantization.

Queries and corpus are partitioned into bounded-size blocks, and each pair of blocks is cogrouped. Within a group,
int8 dot products give a lower and an upper bound on every similarity. Only pairs whose upper bound reaches the
query's k-th best lower bound are rescored in double precision. The bounds always hold, so the result matches a
brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import flatten_lists

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_RESCORE_BATCH_VALUES = 1 << 19
_ROWS_PER_BATCH = 10_000
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RANKED_SCHEMA = _MATCH_SCHEMA.insert(1, pa.field("rank", pa.int32()))


class QuantizedVectors:
    """A batch of same-dimension vectors, with int8 codes of their unit vectors and the quantization error norms."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids = ids
        # Scaling by a power of two preserves cosine similarity and keeps the squares within floating-point range.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        unit_vectors = self.values / self.norms[:, None]
        self.steps = np.abs(unit_vectors).max(axis=1) / 127
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.steps[:, None], axis=1
        )


def cosine_bounds(
    queries: QuantizedVectors, candidates: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cauchy-Schwarz lower and upper bounds on each cosine similarity, using only the quantized vectors."""
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = products * np.outer(queries.steps, candidates.steps)
    margin = np.outer(queries.errors, 1 + candidates.errors) + (
        candidates.errors + _ROUNDING_TOLERANCE
    )
    return estimate - margin, estimate + margin


def _exact_cosines(
    queries: QuantizedVectors,
    rows: np.ndarray,
    candidates: QuantizedVectors,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute exact similarities pair by pair, so equal vectors get bit-identical scores regardless of their tile."""
    dots = np.empty(len(rows))
    batch_size = max(1, _RESCORE_BATCH_VALUES // queries.values.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = (
            queries.values[rows[batch]] * candidates.values[columns[batch]]
        ).sum(axis=1)
    return dots / (queries.norms[rows] * candidates.norms[columns])


def _search_tile(
    queries: QuantizedVectors,
    candidates: QuantizedVectors,
    heaps: list[list],
    k: int,
    skip_own_id: bool,
) -> None:
    """Update each query's top-k min-heap of (score, -id), whose root is its worst neighbour so far."""
    lower, upper = cosine_bounds(queries, candidates)
    allowed = (queries.ids[:, None] != candidates.ids) | (not skip_own_id)
    threshold = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) >= k:
        threshold = np.maximum(
            threshold,
            np.partition(np.where(allowed, lower, -np.inf), -k, axis=1)[:, -k],
        )
    rows, columns = np.nonzero(allowed & (upper >= threshold[:, None]))
    scores = _exact_cosines(queries, rows, candidates, columns)
    ids = candidates.ids[columns]
    top_k_mask = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    top_k = np.lexsort((ids, -scores, rows))[top_k_mask]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappushpop if len(heaps[row]) == k else heapq.heappush
        push(heaps[row], (score, -vec_id))


def _iter_tiles(block: pa.Table, tile_size: int) -> Iterator[QuantizedVectors]:
    for start in range(0, len(block), tile_size):
        tile = block.slice(start, tile_size)
        yield QuantizedVectors(
            tile["id"].to_numpy(),
            flatten_lists(tile["vector"])[0].reshape(len(tile), -1),
        )


def _search_blocks(
    query_block: pa.Table, corpus_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    corpus_tiles = list(_iter_tiles(corpus_block, _TILE_CANDIDATES))
    matches = []
    for queries in _iter_tiles(query_block, _TILE_QUERIES):
        heaps = [[] for _ in queries.ids]
        for candidates in corpus_tiles:
            _search_tile(queries, candidates, heaps, k, skip_own_id)
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            matches += [
                {"query_id": query_id, "vec_id": -neg_id, "score": score}
                for score, neg_id in heap
            ]
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _merge_heaps(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-block matches into each query's top k, holding one heap at a time. Input must be sorted by query."""
    matches = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranked = (
        dict(zip(_RANKED_SCHEMA.names, (query_id, rank, vec_id, score)))
        for query_id, rows in groupby(matches, itemgetter(0))
        for rank, (_, vec_id, score) in enumerate(
            heapq.nsmallest(k, rows, lambda row: (-row[2], row[1])), 1
        )
    )
    while chunk := list(islice(ranked, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RANKED_SCHEMA)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.where(
        F.col(key).isNotNull() & all_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )


def _blocks_needed(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("vector"))).first()[0] or 1) / block_values
    )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return the top `k` corpus rows for each query by cosine similarity.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and the exact `score`. Each block holds about
    `block_values` vector components, and nothing is broadcast. `skip_own_id` excludes corpus rows with the same id
    as the query.

    Ties are broken by the smaller id, and a query with fewer than k candidates returns all of them. Rows are dropped
    if the id is null or the vector is null, empty, all zeros or has a null or non-finite component. Only vectors of
    the same dimension are compared. Queries are deduplicated by id, keeping the minimum vector; corpus rows are not
    deduplicated. If either input is empty, the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _select_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    corpus = _select_valid_vectors(corpus, key, vector)
    n_query_blocks = _blocks_needed(queries, block_values)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_corpus_blocks = max(
        _blocks_needed(corpus, block_values),
        math.ceil(2 * parallelism / n_query_blocks),
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_block(df: DataFrame, row: Column, column: Column):
        blocked_df = df.select(
            "*",
            row.alias("row"),
            column.alias("column"),
            F.size("vector").alias("length"),
        )
        return blocked_df.groupBy("row", "column", "length")

    matches = (
        group_by_block(
            queries, hash_to_block(n_query_blocks), replicate_to_blocks(n_corpus_blocks)
        )
        .cogroup(
            group_by_block(
                corpus,
                replicate_to_blocks(n_query_blocks),
                hash_to_block(n_corpus_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k, skip_own_id),
            "query_id long, vec_id long, score double",
        )
    )
    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_heaps(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )
