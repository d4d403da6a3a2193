"""Test that operators preserve pass-through columns regardless of their names and contents."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from speedmend.llm.main_text import extract_main_text
from speedmend.llm.pieces import round_trip_pieces
from speedmend.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from speedmend.llm.sharding import assign_shards
from speedmend.llm.token_counts import count_tokens
from tests.frames import make_df
from tests.llm.texts import generate_words

# Column names used internally by the operators and their joins, plus names that need quoting.
INTERNAL_COLUMN_NAMES = "id size count Part offset salt salts key_hash filter_block filter_words range document stays result"
EXTRA_COLUMNS = {
    name: name for name in [*INTERNAL_COLUMN_NAMES.split(), "meta.origin", "odd`name"]
}
STEPS = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in STAGES[:-1]
}
STEPS |= {
    "main_text": lambda docs: extract_main_text(docs, "text"),
    "shards": lambda docs: assign_shards(docs, 3),
    "pieces": lambda docs: round_trip_pieces(docs, tokenizer_path(PIECE_MODEL)),
    "token_counts": lambda docs: count_tokens(docs, tokenizer_path(WORD_TOKENIZER)),
}


def make_docs_with_extra_columns() -> DataFrame:
    rows = [
        (doc_id, " ".join(generate_words(40, doc_id)) + ".", "aa", "web")
        for doc_id in (1, 2, 2)
    ]
    docs = make_df(
        "doc_id bigint, text string, lang string, source string", rows
    ).coalesce(1)
    tags = F.create_map(F.lit("licence"), F.lit("open")).alias("tags")
    return docs.select(
        "*", tags, *[F.lit(value).alias(name) for name, value in EXTRA_COLUMNS.items()]
    )


@pytest.mark.parametrize("step", STEPS)
def test_preserves_extra_columns(step, no_broadcasts):
    rows = [
        row.asDict() for row in STEPS[step](make_docs_with_extra_columns()).collect()
    ]
    assert {row["doc_id"] for row in rows} == {1, 2}
    assert all(
        row["tags"] == {"licence": "open"} and EXTRA_COLUMNS.items() <= row.items()
        for row in rows
    )
