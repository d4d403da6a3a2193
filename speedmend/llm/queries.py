"""Queries that apply each corpus operator to a full table, read from `<table>.parquet` in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.llm.columns import null_as_empty
from speedmend.llm.languages import fit_languages, identify_languages
from speedmend.llm.main_text import extract_main_text
from speedmend.llm.mixing import document_sizes, plan_mix, assign_cyclic_weights
from speedmend.llm.near_duplicates import similarity_classes
from speedmend.llm.neighbours import nearest_neighbours
from speedmend.llm.pieces import round_trip_pieces
from speedmend.llm.quality import assess_quality
from speedmend.llm.sharding import assign_shards, shard_for_key
from speedmend.llm.token_counts import count_tokens
from speedmend.llm.warc_reader import index_captures, read_archives
from speedmend.llm.warc_writer import write_archives
from speedmend.workspace import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 150% of the total word count and at most two copies per document.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    sizes = document_sizes(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main article text and its length."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest other embeddings by cosine similarity for each one whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot with 16 shards, and shard with 17."""
    content = null_as_empty("text").cast("binary")
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def document_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    decoded = round_trip_pieces(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    matches_original = (F.col("decoded") == null_as_empty("text")).alias("round_trip")
    return decoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "decoded",
        matches_original,
    )


def document_similarity_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return similarity_classes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on all but the 20% `held_out` split."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "languages", "proportions"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failing line counts per rule, and pass/fail flag."""
    return assess_quality(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return index_captures(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "status",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words `standard_mix` samples from each document, with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = standard_mix(read_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.octet_length(null_as_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
