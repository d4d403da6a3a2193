"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from speedmend.llm.queries import PIECE_MODEL, tokenizer_path
from tests.frames import make_df, collect_sorted, values
from tests.llm.texts import generate_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string"
CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(80 if doc_id else 30_000, doc_id)) + "."
    for doc_id in range(20)
}
NON_ALPHABETIC_TEXTS = {20: None, 21: "", 22: "1 2 3 4 5 6 7 8 9 10 11."}
LOW_QUALITY_TEXTS = {
    30: "Bado kale.",
    31: " | ".join(generate_words(50, 31)),
    32: "bado kale mofi gugu nupa riso. " * 9,
}
DUPLICATE_TEXTS = {40: CLEAN_TEXTS[1], 41: f"Kale {CLEAN_TEXTS[2]}"}


def make_corpus() -> DataFrame:
    texts = (
        CLEAN_TEXTS
        | NON_ALPHABETIC_TEXTS
        | LOW_QUALITY_TEXTS
        | DUPLICATE_TEXTS
        | {3: f"Home | News | Sport\n{CLEAN_TEXTS[3]}"}
    )
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id % 5 else None,
            ["web", "books", None][doc_id % 3],
            len(text or ""),
            "s",
            "k",
        )
        for doc_id, text in texts.items()
    ]
    return make_df(DOCUMENTS_SCHEMA, [*rows, rows[4]])


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    docs_df, stage_outputs = make_corpus(), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df)
    identified_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = stage_outputs
    assert all(df.schema == make_corpus().schema for df in stage_outputs[:-1])
    assert values(identified_df, "doc_id") == sorted(
        [4, *CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS]
    )
    assert values(cleaned_df, "doc_id") == sorted([4, *CLEAN_TEXTS, *DUPLICATE_TEXTS])
    expected = [
        (doc_id, text, len(text), "s", "k") for doc_id, text in CLEAN_TEXTS.items()
    ]
    assert (
        collect_sorted(deduplicated_df, "doc_id", "text", "n_chars", "score", "kept")
        == expected
    )
    assert (
        set(collect_sorted(mixed_df)) <= set(collect_sorted(deduplicated_df))
        and max(values(mixed_df.groupBy("doc_id").count(), "count")) == 2
    )
    reference = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert collect_sorted(encoded_df, "doc_id", "ids") == [
        (doc_id, reference.encode(CLEAN_TEXTS[doc_id]))
        for doc_id in values(mixed_df, "doc_id")
    ]

    make_corpus().write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == collect_sorted(
        encoded_df
    )


def test_handles_empty_input(spark, tmp_path):
    make_df(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
