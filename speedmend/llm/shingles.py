"""Word shingling with 64-bit hashes, MinHash sketches, and pairwise set intersection sizes."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import lengths_to_offsets, pad_texts, iter_slices, utf8_bytes

SKETCH_TOKENS = 128
SKETCH_TOKEN = np.dtype("<u2")

_SLICE_BYTES = 1 << 19
_MATRIX_CELLS = 1 << 21
_BYTE_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_VALUES = _mix64(np.arange(1, 257, dtype=np.uint64)) * _IS_WORD_BYTE
_PERMUTATIONS = (
    _mix64(np.arange(1000, 1000 + SKETCH_TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of every word and the word count of each text."""
    data, offsets = utf8_bytes(pad_texts(texts, " ", ""))
    in_word = _IS_WORD_BYTE.take(data)
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    powers = np.cumprod(np.full(len(data), _BYTE_FACTOR, np.uint64))
    sums = np.add.reduceat(_BYTE_VALUES.take(data) * powers, starts)
    normalized_hashes = (
        sums * powers[::-1][starts] * np.uint64(pow(_BYTE_FACTOR, -len(data), 2**64))
    )
    return _mix64(normalized_hashes), np.diff(np.searchsorted(starts, offsets))


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Too-short texts get one shingle; blank texts get none."""
    word_hashes, counts = _word_hashes(texts)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(counts), shingle_size), 0)
    window_hashes = np.zeros_like(padded)
    for offset in range(shingle_size):
        window_hashes = window_hashes * _WORD_FACTOR + np.roll(padded, -offset)
    window_hashes = _mix64(window_hashes).view(np.int64)
    sets = []
    for start, count in zip(
        lengths_to_offsets(counts + shingle_size).tolist(), counts.tolist()
    ):
        hashes = np.sort(
            window_hashes[start : start + max(count - shingle_size + 1, min(count, 1))]
        )
        is_duplicate = hashes[1:] == hashes[:-1]
        sets.append(
            np.delete(hashes, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else hashes
        )
    return sets


def _fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            for hashes in sets
        ],
        pa.binary(),
    )


def _sketch_batch(texts: pa.Array, shingle_size: int) -> pa.StructArray:
    sets = _shingle_sets(texts, shingle_size)
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    tokens = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((len(sets), SKETCH_TOKENS), SKETCH_TOKEN)
    minhashes[sizes > 0] = np.stack(
        [np.minimum.reduceat(tokens * factor, starts) for factor in _PERMUTATIONS],
        axis=1,
    )
    low_bits, high_bits = np.packbits(minhashes >> 7 & 1, axis=1).view(np.int64).T
    fields = [
        _fingerprints(sets),
        sizes,
        pa.array([row.tobytes() for row in minhashes]),
        low_bits,
        high_bits,
    ]
    return pa.StructArray.from_arrays(
        fields, ["fingerprint", "size", "sketch", "low_bits", "high_bits"]
    )


def minhash_sketch(text_col: str, shingle_size: int) -> Column:
    """Return a struct column summarizing each text's set of `shingle_size`-word shingles.

    `fingerprint` is a 128-bit hash of the set, or null if the set is empty. `sketch` stores 16 bits of each of 128
    MinHash values; two sets match at each position with probability equal to their Jaccard similarity. `low_bits`
    and `high_bits` together store one bit per value.
    """

    @F.arrow_udf(
        "fingerprint binary, size long, sketch binary, low_bits long, high_bits long"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sketch_batch(batch, shingle_size)
                for batch in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    return sketch(text_col)


def with_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace `text` with its distinct word `shingles`, keeping only rows where they match `fingerprint`."""

    @F.arrow_udf("fingerprint binary, shingles array<long>")
    def shingle(texts: pa.Array) -> pa.Array:
        sets = [
            hashes
            for batch in iter_slices(texts, _SLICE_BYTES)
            for hashes in _shingle_sets(batch, shingle_size)
        ]
        fields = [_fingerprints(sets), pa.array(sets, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "shingles"])

    # Mark the UDF nondeterministic so the fingerprint filter does not evaluate it twice.
    shingled_df = df.withColumn("own", shingle.asNondeterministic()("text")).where(
        "own.fingerprint = fingerprint"
    )
    return shingled_df.withColumn("shingles", F.col("own.shingles")).drop("own", "text")


def pairwise_intersection_sizes(
    values: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the matrix of intersection sizes for sets given as parallel arrays of elements and set IDs.

    Multiplies the incidence matrix of shared elements by its transpose, so the diagonal is not meaningful.
    Intended for a bounded number of sets.
    """
    order = np.argsort(values)
    values, set_ids = values[order], set_ids[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for first_column in range(0, columns[-1] + 1 if len(columns) else 0, block_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + block_width]
        )
        incidence = np.zeros(
            (num_sets, columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
