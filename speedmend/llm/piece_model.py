"""Parse SentencePiece model files and check which pieces can be adjacent in a BPE encoding."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Constants from the model's protobuf schema: piece types, model types, then the numbers of the fields we read.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

SPACE_MARK = "▁"
_MEMO_BITS = 20


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield number, message[pos : pos + length]
            pos += length


class PieceModel:
    """The vocabulary of a lossless unigram or BPE model, i.e. one with byte fallback and no normalization.

    The file's whitespace marker is replaced with a regular space in the piece texts.
    """

    def __init__(self, content: bytes) -> None:
        fields = list(_parse_protobuf_fields(content))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        self.texts = [
            piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        self.scores = np.array(
            [
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        )
        self.kinds = np.array([piece.get(_PIECE_KIND, NORMAL) for piece in pieces])
        self.is_bpe = trainer.get(_MODEL_KIND) == _BPE
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        if (
            trainer.get(_MODEL_KIND, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
            or normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or np.isin(self.kinds, [USER_DEFINED, UNUSED]).any()
        ):
            raise ValueError(
                "need a unigram or BPE model with byte fallback, no normalization and no custom pieces"
            )
        self.unknown_id = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.ids = {
            self.texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.kinds == NORMAL).tolist()
        }
        byte_piece_ids = {
            self.texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.kinds == BYTE)
        }
        self.byte_ids = np.array(
            [byte_piece_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )


def _before_last_merge(text: str, ranks: dict[str, float]) -> list[str]:
    """Apply BPE merges to a piece's characters until at most two parts remain or no merge applies."""
    parts = list(text)
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, np.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == np.inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class MergeOrder:
    """The merge order of a BPE model: highest score first, with ties broken by leftmost position.

    A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair encodes to the same two
    pieces in isolation. This reduces BPE to a best-path search over the same lattice that a unigram model uses.
    """

    def __init__(self, model: PieceModel) -> None:
        self._size = len(model.texts)
        self._made_at = np.full(self._size, -np.inf)
        self._left, self._right = np.zeros((2, self._size), np.int64)
        ranks = {
            text: -model.scores[piece_id].item() for text, piece_id in model.ids.items()
        }
        self.attainable = {}
        for text, piece_id in model.ids.items():
            parts = _before_last_merge(text, ranks)
            if len(parts) <= 2:
                self.attainable[text] = piece_id
            if len(parts) == 2:
                self._made_at[piece_id] = ranks[text]
                self._left[piece_id], self._right[piece_id] = (
                    model.ids[parts[0]],
                    model.ids[parts[1]],
                )

        merged_ids = np.flatnonzero(self._made_at > -np.inf)
        left = self._left[merged_ids]
        right = self._right[merged_ids]
        if (
            np.maximum(self._made_at[left], self._made_at[right])
            > self._made_at[merged_ids]
        ).any():
            raise ValueError(
                "a piece of this BPE model scores higher than one of its parts"
            )
        order = np.argsort(left * self._size + right)
        self._pairs = np.append((left * self._size + right)[order], self._size**2)
        self._turns = np.append(self._made_at[merged_ids][order], np.inf)
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def _work_out(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the merges at each pair's boundary, latest first, and check that no merge across it takes priority."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_parent_rank = right_parent_rank = np.full(len(left), np.inf)
        while len(active):
            pairs = left * self._size + right
            positions = np.searchsorted(self._pairs, pairs)
            rank = np.where(
                self._pairs[positions] == pairs, self._turns[positions], np.inf
            )
            would_merge = (rank < left_parent_rank) & (rank <= right_parent_rank)
            is_valid[active[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            unresolved = ~would_merge & (np.maximum(left_rank, right_rank) > -np.inf)
            left_parent_rank = np.where(undo_left, left_rank, left_parent_rank)[
                unresolved
            ]
            right_parent_rank = np.where(undo_left, right_parent_rank, right_rank)[
                unresolved
            ]
            left = np.where(undo_left, self._right[left], left)[unresolved]
            right = np.where(undo_left, right, self._left[right])[unresolved]
            active = active[unresolved]
        return is_valid

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's text as the same two pieces. Recent results are cached."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (pairs * 0x9E3779B1 >> 16) & ((1 << _MEMO_BITS) - 1)
        cached = self._memo.take(slots)
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            cached[misses] = self._memo[slots[misses]] = pairs[
                misses
            ] << 1 | self._work_out(*np.divmod(pairs[misses], self._size))
        return (cached & 1).astype(bool)
