"""A word-level BPE tokenizer as a deterministic transducer that reads bytes and emits token counts.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair. A word can
therefore be scanned left to right, tracking the candidate tokens for each possible start position. These candidate
sets form the transducer's state. A token is counted once every remaining hypothesis includes it.
"""

from collections import defaultdict
from math import inf

SPACE, LETTER, DIGIT, OTHER, CONTINUATION = range(5)

# The pre-tokenization pattern that `transition` implements, and the contraction suffixes it keeps intact.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_STARTS = {suffix[:2] for suffix in _CONTRACTIONS}

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + n) for n, byte in enumerate(_UNPRINTABLE)
}
_WORD_END = " "

# A partial token: (prefix, candidate bitmask relative to the prefix's vocabulary range, pending count before it).
Hypothesis = tuple[str, int, int]
# (last token if the word is cut here, pending token count up to and including it, active hypotheses).
WordState = tuple[str, int, tuple[Hypothesis, ...]]
# (character class of the current word or the contraction prefix seen so far, state within the word).
State = tuple[int | str, WordState]

_EMPTY_WORD_STATE: WordState = ("", 0, ())
START_STATE: State = (SPACE, _EMPTY_WORD_STATE)


class WordAutomaton:
    """Counts the BPE tokens in one word. Token sets are bitmasks over the sorted vocabulary."""

    def __init__(
        self, vocabulary: list[str], merges: list[tuple[str, str]], end_suffix: str
    ) -> None:
        def mark_word_end(token: str) -> str:
            return (
                token.removesuffix(end_suffix) + _WORD_END
                if token.endswith(end_suffix)
                else token
            )

        merges = [(left, mark_word_end(right)) for left, right in merges]
        self._tokens = sorted(map(mark_word_end, vocabulary))
        self._range: dict[str, tuple[int, int]] = {}
        for index, token in enumerate(self._tokens):
            for length in range(1, len(token) + 1):
                start, _ = self._range.get(token[:length], (index, index))
                self._range[token[:length]] = (start, index + 1)

        # Merging `left` and `right` rules out any following token whose first piece is still `right` at that rank.
        self._last_merge = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        self._spoils = defaultdict(list)
        prefix_masks = {token: self._bit(token) for token in self._tokens}
        for rank, (left, right) in reversed(list(enumerate(merges))):
            if not prefix_masks.keys() >= {left, right, left + right}:
                raise ValueError(
                    "every token must be made by one merge, after its parts"
                )
            prefix_masks[left] |= prefix_masks.pop(left + right)
            self._spoils[left, right[0]].append((rank, prefix_masks[right]))
        if not prefix_masks.keys() >= {
            char + end for char in _BYTE_TO_UNICODE.values() for end in ("", _WORD_END)
        }:
            raise ValueError(
                "the vocabulary must hold every byte, inside a word and at its end"
            )

        self._attainable = {
            char: self._bit(char) | self._bit(char + _WORD_END)
            for char in _BYTE_TO_UNICODE.values()
        }
        for rank, (left, right) in enumerate(merges):
            if self._attainable[left[0]] & self._bit(left) and self._followers(
                left, right[0], rank
            ) & self._bit(right):
                self._attainable[left[0]] |= self._bit(left + right)

    def _bit(self, token: str) -> int:
        return 1 << (self._range[token][0] - self._range[token[0]][0])

    def _followers(self, token: str, char: str, rank_limit: float = inf) -> int:
        """Return the bitmask of tokens starting with `char` that can follow `token`.

        A token is excluded if a merge ranked below `rank_limit` would cross the boundary between the two.
        """
        excluded = 0
        while token:
            for rank, mask in self._spoils.get((token, char), ()):
                if rank < rank_limit:
                    excluded |= mask
            rank_limit, token = self._last_merge.get(token, (0, ""))
        return self._attainable[char] & ~excluded

    def step(self, state: WordState, char: str) -> tuple[WordState, int]:
        """Consume one character and return the next state and the number of newly finalized tokens."""
        last_token, pending, hypotheses = state
        extended = (
            []
            if char == _WORD_END
            else [(char, self._followers(last_token, char), pending)]
        )
        for prefix, mask, pending_before in hypotheses:
            if token_range := self._range.get(prefix + char):
                start, end = token_range
                mask = (mask >> (start - self._range[prefix][0])) & (
                    (1 << (end - start)) - 1
                )
                extended.append((prefix + char, mask, pending_before))
        active = []
        for prefix, mask, pending_before in extended:
            if mask & 1 and self._tokens[self._range[prefix][0]] == prefix:
                last_token, pending, mask = prefix, pending_before + 1, mask - 1
            if mask:
                active.append((prefix, mask, pending_before))
        finalized = min([pending, *[pending_before for _, _, pending_before in active]])
        hypotheses = tuple(
            [
                (prefix, mask, pending_before - finalized)
                for prefix, mask, pending_before in active
            ]
        )
        return (last_token, pending - finalized, hypotheses), finalized

    def read(self, state: WordState, chars: str) -> tuple[WordState, int]:
        """Apply `step` to each character, skipping end-of-word markers outside a word."""
        emitted = 0
        for char in chars:
            if char != _WORD_END or state != _EMPTY_WORD_STATE:
                state, finalized = self.step(state, char)
                state = _EMPTY_WORD_STATE if char == _WORD_END else state
                emitted = emitted + finalized
        return state, emitted


def transition(
    automaton: WordAutomaton, state: State, byte: int, char_class: int
) -> tuple[State, int]:
    """Advance the pre-tokenizer and word automaton by one byte. Return the next state and emitted token count."""
    mode, word_state = state
    char, chars = _BYTE_TO_UNICODE[byte], ""
    if isinstance(mode, str):
        # Only the apostrophe has been consumed; a second character is buffered until the contraction is resolved.
        if mode + char in _CONTRACTIONS:
            word_state, emitted = automaton.read(
                word_state, mode[1:] + char + _WORD_END
            )
            return (SPACE, word_state), emitted
        if mode + char in _CONTRACTION_STARTS:
            return (mode + char, word_state), 0
        mode, chars = (OTHER, "") if mode == "'" else (LETTER, _WORD_END + mode[1:])

    if char_class == SPACE or (char_class == CONTINUATION and mode == SPACE):
        mode, chars = SPACE, chars + _WORD_END
    elif char_class == CONTINUATION or (char_class == mode and char_class != DIGIT):
        chars += char
    else:
        mode = char if char == "'" else char_class
        chars = chars + _WORD_END + char
    word_state, emitted = automaton.read(word_state, chars)
    return (mode, word_state), emitted
