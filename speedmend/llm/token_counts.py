"""Exact token counts without materializing tokens, using a finite-state transducer compiled from a tokenizer file.

Each transition stores the number of tokens it emits. Texts are split into fixed-size chunks, regardless of word
boundaries, and all chunks run through the transition table in parallel. This gives each chunk a map from its possible
entry states to an exit state and a token count. A parallel prefix scan then composes the maps.
"""

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from speedmend.llm.batches import (
    WorkerCache,
    limit_batch_bytes,
    lengths_to_offsets,
    iter_slices,
)
from speedmend.llm.columns import null_as_empty
from speedmend.llm.token_automaton import (
    CONTINUATION,
    DIGIT,
    LETTER,
    OTHER,
    SPACE,
    SPLIT_PATTERN,
    START_STATE,
    WordAutomaton,
    transition,
)

# Use a prime so that chunks of a periodic text start at every offset within its period.
_CHUNK_BYTES = 251
_LOOKBACK_BYTES = 24
_SLICE_BYTES = 1 << 21
_MAX_TABLE_BYTES = 64 << 20
_COUNT_BITS = 10
_START_ID = 1
_UNKNOWN = 255
# Outside these Latin and punctuation ranges, normalization may need more than `str.lower`.
_NON_LATIN = re.compile("[^\x00-\u024f\u2010-\u2027]")


def _parse_tokenizer(content: bytes) -> dict:
    """Parse a tokenizer definition, raising ValueError if the transducer does not support it."""
    definition = json.loads(content)
    model = definition["model"]
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and normalizers
        == [{"type": "NFC"}, whitespace_normalizer, {"type": "Lowercase"}]
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": SPLIT_PATTERN}
        and not (
            pre_tokenizers[1]["use_regex"] or pre_tokenizers[1]["add_prefix_space"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE tokenizer with word ends can be compiled"
        )
    return definition


class TransitionTable:
    """An array-backed transducer. Transitions are compiled lazily because the full table would take gigabytes."""

    def __init__(self, automaton: WordAutomaton) -> None:
        self._words = automaton
        self._states = [None, START_STATE]
        self._state_ids = {START_STATE: _START_ID}
        self._symbols: list[int] = []
        self._columns = np.full((CONTINUATION + 1) << 8, -1, np.int16)
        self.entries = np.zeros((1024, 0), np.uint32)

    def columns(self, symbols: np.ndarray) -> np.ndarray:
        """Return the column index of each symbol (`char_class << 8 | byte`), adding columns for new symbols."""
        columns = self._columns.take(symbols)
        if columns.min(initial=0) >= 0:
            return columns
        self._symbols += np.unique(symbols[columns < 0]).tolist()
        self._columns[self._symbols] = np.arange(len(self._symbols))
        self.entries = np.pad(
            self.entries, [(0, 0), (0, len(self._symbols) - self.entries.shape[1])]
        )
        return self._columns.take(symbols)

    def _compile(self, state_id: int, column: int) -> None:
        char_class, byte = divmod(self._symbols[column], 256)
        target, emitted = transition(
            self._words, self._states[state_id], byte, char_class
        )
        target_id = self._state_ids.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
            if target_id == len(self.entries):
                self.entries = np.pad(self.entries, [(0, target_id // 2), (0, 0)])
        self.entries[state_id, column] = target_id << _COUNT_BITS | emitted

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk of column indices from its entry state. Return the exit states and emitted token counts."""
        emitted = np.zeros(len(states), np.uint32)
        width = self.entries.shape[1]
        for columns in np.ascontiguousarray(chunks.T):
            cells = states.astype(np.intp) * width + columns
            entries = self.entries.take(cells)
            if not entries.all():
                for cell in set(cells[entries == 0].tolist()):
                    self._compile(*divmod(cell, width))
                entries = self.entries.take(cells)
            states = entries >> _COUNT_BITS
            emitted += entries & ((1 << _COUNT_BITS) - 1)
        return states.astype(np.int64), emitted


def _state_maps(
    table: TransitionTable, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry slot and the token count for each chunk (row) and entry state (slot).

    The state depends mostly on recent input, so each entry state is predicted from the tail of the previous chunk.
    Exit states missing from the next chunk's map are added until a fixed point is reached, which guarantees that
    the maps contain the actual path.
    """
    predicted, _ = table.run(
        np.full(len(chunks) - 1, _START_ID), chunks[:-1, -_LOOKBACK_BYTES:]
    )
    missing = np.arange(len(chunks)) << 32 | np.concatenate([[_START_ID], predicted])
    entries = exits = counts = np.empty(0, np.int64)
    while len(missing):
        states, emitted = table.run(missing & 0xFFFFFFFF, chunks[missing >> 32])
        reached = ((missing >> 32) + 1) << 32 | states
        entries = np.append(entries, missing)
        exits = np.append(exits, reached)
        counts = np.append(counts, emitted)
        missing = np.setdiff1d(reached[reached >> 32 < len(chunks)], entries)

    sorted_entries = np.sort(entries)

    def get_slots(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_entries, keys) - np.searchsorted(
            sorted_entries, keys >> 32 << 32
        )

    next_slots, emissions = np.zeros(
        (2, len(chunks), get_slots(entries).max() + 1), np.int64
    )
    (
        next_slots[entries >> 32, get_slots(entries)],
        emissions[entries >> 32, get_slots(entries)],
    ) = (get_slots(exits), counts)
    return next_slots, emissions


def scan_maps(next_slots: np.ndarray, emissions: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, starting from slot 0, in log2(chunks) scan steps."""
    next_slots = next_slots.copy()
    emissions = emissions.copy()
    stride = 1
    while stride < len(emissions):
        entry_slots = next_slots[:-stride]
        emissions[stride:] = emissions[:-stride] + np.take_along_axis(
            emissions[stride:], entry_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], entry_slots, axis=1
        )
        stride *= 2
    return emissions[:, 0]


class TokenCounter:
    """A compiled token counter. Unicode handling is delegated to `tokenizers` to avoid Unicode version mismatches."""

    def __init__(self, content: bytes) -> None:
        definition = _parse_tokenizer(content)
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = WordAutomaton(
            list(model["vocab"]), merges, model["end_of_word_suffix"]
        )
        self._table = TransitionTable(self._words)
        self._unicode = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def _kind(self, char: str) -> int:
        def count_words(text: str) -> int:
            return len(self._unicode.pre_tokenizer.pre_tokenize_str(text))

        if not count_words(char):
            return SPACE
        return (
            LETTER
            if count_words("a" + char) == 1
            else OTHER if count_words("#" + char) == 1 else DIGIT
        )

    def _symbols(self, data: bytes) -> np.ndarray:
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        if new_code_points := np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            self._kinds[new_code_points] = [
                self._kind(chr(code_point)) for code_point in new_code_points
            ]
            char_classes = self._kinds.take(code_points)
        byte_values = np.frombuffer(data, np.uint8)
        byte_classes = np.full(len(byte_values), CONTINUATION, np.uint8)
        byte_classes[byte_values & 0xC0 != 0x80] = char_classes
        return byte_classes.astype(np.uint16) << 8 | byte_values

    def _whole_chunks(self, text: str) -> bytes:
        """Normalize the text and pad it to a chunk boundary, with at least one space to terminate the last word."""
        data = (
            self._unicode.normalizer.normalize_str(text)
            if _NON_LATIN.search(text)
            else text.lower()
        ).encode()
        return data.ljust((len(data) // _CHUNK_BYTES + 1) * _CHUNK_BYTES)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        if not texts:
            return np.empty(0, np.int64)
        if self._table.entries.nbytes > _MAX_TABLE_BYTES:
            self._table = TransitionTable(self._words)
        plain_texts, added_counts = zip(
            *(self._added.subn(" ", text) for text in texts)
        )
        padded = [self._whole_chunks(text) for text in plain_texts]
        chunks = self._table.columns(self._symbols(b"".join(padded))).reshape(
            -1, _CHUNK_BYTES
        )
        prefix_sums = np.concatenate(
            [[0], scan_maps(*_state_maps(self._table, chunks))]
        )
        return (
            np.diff(
                prefix_sums[
                    lengths_to_offsets([len(text) // _CHUNK_BYTES for text in padded])
                ]
            )
            + added_counts
        )


def count_tokens(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` library's count without special tokens or truncation.

    The tokenizer file is read on the driver and must define a lowercasing byte-level BPE with an end-of-word suffix.
    A special token that appears literally in a text counts as one token.

    Null and empty texts have 0 tokens. Each text is counted independently and in full, so duplicate rows get the same
    count and no shuffle is needed. Empty input yields empty output. An existing `n_tokens` column is overwritten.
    """
    content = Path(tokenizer_path).read_bytes()
    _parse_tokenizer(content)
    limit_batch_bytes(df.sparkSession)
    counter = WorkerCache(df.sparkSession, TokenCounter, content)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    counter.get().count(batch.to_pylist())
                    for batch in iter_slices(texts, _SLICE_BYTES)
                ]
            )
        )

    return df.withColumn("n_tokens", count(F.make_valid_utf8(null_as_empty(text_col))))
