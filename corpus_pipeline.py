"""Pipeline from raw documents to token IDs: language and quality filtering, deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's full output and the table directory. All stages except the last
preserve the input columns. Edge cases are handled by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.llm.languages import fit_languages, identify_languages
from speedmend.llm.mixing import apply_mix
from speedmend.llm.near_duplicates import drop_near_duplicates
from speedmend.llm.pieces import encode_pieces
from speedmend.llm.quality import assess_quality
from speedmend.llm.queries import PIECE_MODEL, read_table, standard_mix, tokenizer_path
from speedmend.workspace import new_folder

MIN_LANGUAGE_SCORE = 0.4
# A row group is the smallest input split for the next stage, and the writer buffers one in memory.
_ROW_GROUP_BYTES = 16 << 20


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a struct to avoid name collisions with columns added by an operator."""
    return docs.select(F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled documents and drop texts with no letters or no dominant language.

    Unlabeled documents can pass the filter, but if no document has a label, all documents are dropped.
    """
    scored_df = identify_languages(
        _pack_documents(docs), fit_languages(docs), text="document.text"
    )
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail quality rules and drop documents that are too short, repetitive or lose too much text."""
    passed_df = assess_quality(_pack_documents(docs), text="document.text").where(
        "kept"
    )
    cleaned_doc = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return passed_df.select(cleaned_doc.alias("document")).select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights. Upsampled rows keep their ID."""
    return apply_mix(docs, standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece `ids` and `n_tokens` for each row, with its document ID, language and source."""
    encoded_df = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", clean_lines),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{output_dir}/{name}"
        )
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
