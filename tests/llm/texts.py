"""Text generators and helpers for tests. All text, including malformed text, is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame

from speedmend.llm.columns import WORD_PATTERN
from tests.frames import make_df, collect_sorted

_FRAGMENTS = [
    *"aaeeinost   '''rvlsdm.,!-=\n\r\t07é▁ΣİßẞǅÅ中文😀²\xa0\x00\x1c\x85\u0301\U0001e900\U000e0041",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "    ",
        "the",
        "ing",
        "'re",
        "'ll",
        "'VE",
        "Привет",
        "tion",
    ],
]


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random strings of letters, contractions, whitespace, special tokens and Unicode edge cases."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 300))) for _ in range(count)
    ]


def generate_words(
    count: int, seed: int, syllables: str = "ba do fi gu ka le mo nu pa ri so te"
) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def create_documents_df(texts: Iterable[str | None]) -> DataFrame:
    return make_df("doc_id bigint, text string", enumerate(texts))


def get_values_by_doc_id(df: DataFrame, column: str) -> list:
    """Return the column's values ordered by `doc_id`."""
    return [value for _, value in collect_sorted(df, "doc_id", column)]
