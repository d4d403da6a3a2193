"""Test line-level quality rules on synthetic text, and quality metrics against a reference implementation."""

import re
from collections import Counter
from random import Random

from speedmend.llm.quality import QualityRules, assess_quality, first_failed_rule
from speedmend.llm.queries import document_quality, read_table
from tests.frames import get_query_plan, collect_sorted
from tests.llm.texts import (
    get_values_by_doc_id,
    generate_fuzz_texts,
    generate_words,
    create_documents_df,
    extract_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SENTENCE = " ".join(generate_words(12, 0)) + "."
EXPECTED_FAILURE_REASONS = {
    "A plain sentence.": None,
    'She said "no!" \r': None,
    "这是一个句子。": None,
    "Prices rose by 5% & more, to $7.": None,
    " \t": None,
    f"{SENTENCE} And then it was cut o": None,
    f"{SENTENCE} Our privacy policy changed. {SENTENCE} {SENTENCE}": None,
    f"Write a | b | c for a pipe. {SENTENCE}": None,
    "A heading": "punctuation",
    SENTENCE[:-1]: "punctuation",
    "WOW!! SO!! GOOD!!": "punctuation",
    "buy*** now$$$ cheap###.": "punctuation",
    "Home | News | Sport.": "navigation",
    "Shop > Shoes > Red": "navigation",
    "Read more...": "navigation",
    "All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
}


def compute_expected_metrics(doc_id: int, text: str | None) -> tuple:
    words = extract_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_reports_first_failed_rule_per_line():
    lines_df = create_documents_df(EXPECTED_FAILURE_REASONS)
    assert (
        dict(lines_df.select("text", first_failed_rule(lines_df.text)).collect())
        == EXPECTED_FAILURE_REASONS
    )


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold():
    line_at_threshold = "x" * len(SENTENCE)
    texts = [
        f"Home | News | Sport\n{SENTENCE}\n\nAll rights reserved.",
        f"{SENTENCE}\n{line_at_threshold}",
    ]
    quality_df = assess_quality(
        create_documents_df([*texts, f"{SENTENCE}\n{line_at_threshold}x"])
    )
    assert get_values_by_doc_id(quality_df, "clean_text") == [
        f"{SENTENCE}\n",
        SENTENCE,
        SENTENCE,
    ]
    assert get_values_by_doc_id(quality_df, "kept") == [True, True, False]
    counts = get_values_by_doc_id(
        quality_df,
        "array(n_navigation_lines, n_boilerplate_lines, n_punctuation_lines)",
    )
    assert counts == [[1, 1, 0], [0, 0, 1], [0, 0, 1]]
    assert get_values_by_doc_id(
        assess_quality(create_documents_df(texts), QualityRules(max_lost_share=0.1)),
        "kept",
    ) == [False, False]


def test_metrics_match_reference_implementation():
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "\n", "\x0b"], k=length))
        for length in range(120)
    ]
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    long_text = " ".join(generate_words(150_000, 1) + generate_words(50_000, 1))
    texts = [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        "x\nx\nx \n \n ",
        text_at_threshold,
        long_text,
        *repetitive_texts,
        *generate_fuzz_texts(100),
    ]
    expected = [compute_expected_metrics(*row) for row in enumerate(texts)]
    assert (
        collect_sorted(assess_quality(create_documents_df(texts)), *METRIC_COLUMNS)
        == expected
    )
    assert expected[5][-2:] == (10, False)


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    docs_df = create_documents_df([None, SENTENCE]).selectExpr(
        "*", "'old' AS kept", "1 AS measures", "2 AS cleaning"
    )
    actual = collect_sorted(
        assess_quality(docs_df.union(docs_df)),
        "kept",
        "clean_text",
        "lost_share",
        "measures",
        "cleaning",
    )
    assert actual == [(False, "", 0, 1, 2)] * 2 + [(True, SENTENCE, 0, 1, 2)] * 2
    assert assess_quality(docs_df.limit(0)).collect() == []


def test_sample_quality_matches_labels_without_python_udfs_or_shuffle(
    spark, sample_folder, sample_texts
):
    quality_df = document_quality(spark, sample_folder)
    assert "Python" not in get_query_plan(
        quality_df
    ) and "Exchange" not in get_query_plan(quality_df)
    assert collect_sorted(quality_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(*row) for row in sorted(sample_texts.items())
    ]
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05
