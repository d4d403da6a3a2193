"""SentencePiece encoding and decoding, using a batched Viterbi search in NumPy.

Texts are split into words at boundaries that no piece can span. Distinct words of the same length are processed
together, one character at a time: substrings ending at that position are looked up by hash in the sorted piece
keys, and the highest-scoring one is stored as a backpointer. For BPE models, transitions are restricted to pairs
that BPE would leave unmerged, so the ids match the `sentencepiece` library for both unigram and BPE models.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import (
    WorkerCache,
    split_bytes,
    limit_batch_bytes,
    lengths_to_offsets,
    pad_texts,
    iter_slices,
    utf8_bytes,
)
from speedmend.llm.columns import unique_column_name
from speedmend.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    MergeOrder,
    PieceModel,
)

_HASH_FACTOR = 0x9E3779B97F4A7C15
_INDEX_BITS = 18
_SLICE_BYTES = 1 << 21
_SLICE_IDS = 1 << 19
_WORDS_PER_BATCH = 4096
# SentencePiece's score penalty for an out-of-vocabulary character, and its surface form for the unknown piece.
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "
# Python's surrogateescape maps each invalid byte to one of these surrogates; SentencePiece emits U+FFFD instead.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * _HASH_FACTOR % 2**64
    return value


class PieceEncoder:
    """Encodes batches of texts as piece ids."""

    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel(content)
        self._order = MergeOrder(model) if model.is_bpe else None
        vocab = self._order.attainable if self._order else model.ids
        self._longest = max(map(len, vocab))
        self._scores = model.scores.copy()
        self._scores[model.unknown_id] = (
            model.scores[model.kinds == NORMAL].min() - _UNKNOWN_PENALTY
        )

        keys, ids = zip(
            *sorted((_hash(text), piece_id) for text, piece_id in vocab.items()),
            (2**64 - 1, model.unknown_id)
        )
        self._keys = np.array(keys, np.uint64)
        self._ids = np.array(ids, np.int32)
        hash_prefixes = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << (
            64 - _INDEX_BITS
        )
        self._directory = np.searchsorted(self._keys, hash_prefixes)

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        byte_bigrams = {
            pair for data in map(str.encode, vocab) for pair in zip(data, data[1:])
        }
        for pair in byte_bigrams:
            self._may_cut[pair] = False

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and piece ids of matching hashes. The prefix index avoids most binary searches."""
        positions = self._directory.take((hashes >> (64 - _INDEX_BITS)).view(np.int64))
        unresolved = np.flatnonzero(self._keys.take(positions) < hashes)
        positions[unresolved] = np.searchsorted(self._keys, hashes[unresolved])
        matches = np.flatnonzero(self._keys.take(positions) == hashes)
        return matches, self._ids.take(positions.take(matches))

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Segment equal-length words, one per row. Return the id of the piece ending at each character, or -1."""
        n_words, length = code_points.shape
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self._model.unknown_id, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        word_idx = np.arange(n_words)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] = (
                hashes[starts] + (code_points[:, end - 1] + 1)
            ) * np.uint64(_HASH_FACTOR)
            edges, piece_ids = self._probe(hashes[starts].ravel())
            candidates = np.full(hashes[starts].shape, self._model.unknown_id, np.int32)
            candidates.ravel()[edges] = piece_ids
            path_scores = np.full(candidates.shape, -np.inf)
            path_scores[-1] = (
                best_scores[end - 1] + self._scores[self._model.unknown_id]
            )
            scores = best_scores[starts].take(edges) + self._scores.take(piece_ids)
            if self._order:
                scores = np.where(
                    self._order.stay_apart(last_piece[starts].take(edges), piece_ids),
                    scores,
                    -np.inf,
                )
            path_scores.ravel()[edges] = scores
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                candidates[best_idx, word_idx],
            )
            backpointers[end] = starts.start + best_idx

        ids_by_end = np.full(code_points.shape, -1, np.int32)
        ends = np.full(n_words, length)
        while len(word_idx):
            ids_by_end[word_idx, ends - 1] = last_piece[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return ids_by_end

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, _ = utf8_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
                char_idx = starts[
                    batch_start : batch_start + _WORDS_PER_BATCH, None
                ] + np.arange(length)
                ids_by_end[char_idx] = self._viterbi(code_points[char_idx])

        is_unknown = ids_by_end == self._model.unknown_id
        ids_per_character = (ids_by_end >= 0).astype(np.int64)
        ids_per_character[is_unknown] = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[is_unknown]
        )
        ids = np.repeat(ids_by_end, ids_per_character)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self._model.unknown_id] = self._model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids_per_character)[offsets], ids
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids. Null and empty texts produce an empty list."""
        prefixed = pc.if_else(
            pc.not_equal(texts, ""), pad_texts(texts, self._model.prefix, ""), texts
        ).fill_null("")
        data, offsets = utf8_bytes(pc.replace_substring(prefixed, SPACE_MARK, " "))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )


class PieceDecoder:
    """Decodes batches of piece ids into texts."""

    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel(content)
        surfaces = [text.encode() for text in model.texts]
        surfaces[model.unknown_id] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        prefix = model.prefix.encode()
        unprefixed = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + unprefixed, pa.large_binary())
        self._is_control = model.kinds == CONTROL

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids into text. A null list produces an empty string."""
        vocab_size = len(self._model.texts)
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        control_idx = np.flatnonzero(self._is_control.take(ids))
        # A control piece terminates a UTF-8 sequence, so map a continuation byte after it to the invalid byte 0xFF.
        next_idx = control_idx[control_idx < len(ids) - 1] + 1
        ids[next_idx[np.isin(ids[next_idx], self._model.byte_ids[0x80:0xC0])]] = (
            self._model.byte_ids[0xFF]
        )
        ids = np.delete(ids, control_idx)
        offsets = offsets - np.searchsorted(control_idx, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        texts = split_bytes(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )


def _read_model(path: str) -> bytes:
    content = Path(path).read_bytes()
    PieceModel(content)
    return content


def encode_pieces(
    docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add an `ids` column with the piece ids of each document's full text, without BOS or EOS tokens.

    The model file is read on the driver. Null and empty texts produce an empty list. Rows are encoded independently
    with no shuffle, so duplicates get the same ids. Ties between paths are broken by the longer last piece.
    Empty input returns an empty result. An existing `ids` column is overwritten.
    """
    limit_batch_bytes(docs.sparkSession)
    encoder = WorkerCache(docs.sparkSession, PieceEncoder, _read_model(model_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encoder.get().encode(chunk) for chunk in iter_slices(texts, _SLICE_BYTES)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use of the ids.
    return docs.withColumn(ids, encode.asNondeterministic()(F.make_valid_utf8(text)))


def decode_pieces(
    df: DataFrame, model_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add a `text` column decoded from each row's piece ids.

    This is the inverse of `encode_pieces`, except that SentencePiece converts U+2581 to a space. Null and empty lists
    produce an empty string, and control pieces are skipped. Null or out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes as U+FFFD. An existing `text` column is overwritten.
    """
    limit_batch_bytes(df.sparkSession)
    decoder = WorkerCache(df.sparkSession, PieceDecoder, _read_model(model_path))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoder.get().decode(chunk) for chunk in iter_slices(id_lists, _SLICE_IDS)]
        )

    return df.withColumn(text, decode(ids))


def round_trip_pieces(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Encode into `ids` and decode into `decoded` in a single UDF, using one Python worker per task instead of two."""
    limit_batch_bytes(docs.sparkSession)
    codec = WorkerCache(
        docs.sparkSession,
        lambda content: (PieceEncoder(content), PieceDecoder(content)),
        _read_model(model_path),
    )

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.get()
        encoded = map(encoder.encode, iter_slices(texts, _SLICE_BYTES))
        chunks = [
            pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["ids", "decoded"])
            for ids in encoded
        ]
        return pa.concat_arrays(chunks)

    result_col = unique_column_name(docs, "result")
    result_df = docs.withColumn(
        result_col, round_trip.asNondeterministic()(F.make_valid_utf8(text))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in ("ids", "decoded")}
    ).drop(result_col)
