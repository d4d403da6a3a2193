"""Line-level quality filtering, using only built-in expressions and no shuffle.

Each line is checked independently and failing lines are removed. Documents that lose too much text are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.llm.columns import WORD_PATTERN, let, null_as_empty, unique_column_name

_WINDOW_WORDS = 5
_SYMBOLS = r"[#*$%&|<>]+"

# Terminal punctuation, optionally followed by closing quotes and brackets.
_SENTENCE_END = r"[.!?…。！？؟।]['\"’”»)\]]*+"
# Noise characters: symbols, and runs of two or more exclamation or question marks.
_NOISE = r"[#*$%&<>{}^~=!?](?:(?<=[!?])[!?]++|(?<![!?]))"
# Separators between menu or breadcrumb entries.
_SEPARATOR = r"[|>›·•]"
# Link and button labels, matched against the whole line.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
    "about us",
    "share this",
)
# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"copyright (?:\(c\)|©|\d{4})",
    "licensed under",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Lengths are in characters.

    A line fails on
    - navigation if it is a link label, or has separators around entries shorter than `menu_entry_chars` on average;
    - boilerplate if it contains a boilerplate phrase and is at most `notice_chars` long;
    - punctuation if its fraction of noise characters exceeds `max_noise_share`, or if it lacks terminal punctuation.
      For lines of at least `prose_chars`, a sentence ending mid-line is enough, so truncated paragraphs are kept.

    A document fails if it has fewer than `min_words` words, if more than `max_repeat_percent` of its words are in
    duplicate 5-grams, or if more than `max_lost_share` of the characters in its lines are removed.
    """

    menu_entry_chars: int = 30
    notice_chars: int = 200
    max_noise_share: float = 0.15
    prose_chars: int = 60
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def _count_matching_chars(text: Column, ascii_pattern: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, ascii_pattern, "")
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first failed rule ('navigation', 'boilerplate' or 'punctuation'), or null for blank or valid lines."""

    def apply_rules(n_chars: Column) -> Column:
        entry_threshold = F.greatest(F.lit(2), n_chars / rules.menu_entry_chars)
        is_menu = F.regexp_count(line, F.lit(_SEPARATOR)) + 1 > entry_threshold
        is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(_NAVIGATION_LABELS)})\W*+$")
        is_boilerplate = (n_chars <= rules.notice_chars) & F.lower(line).rlike(
            "|".join(_BOILERPLATE_PHRASES)
        )
        is_prose = (
            (n_chars >= rules.prose_chars) & line.rlike(rf"{_SENTENCE_END}\s")
        ) | line.rlike(rf"{_SENTENCE_END}\s*+\z")
        is_noisy = _count_matching_chars(line, _NOISE) > rules.max_noise_share * n_chars
        return (
            F.when(is_menu | is_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~is_prose | is_noisy, "punctuation")
        )

    return F.when(line.rlike(WORD_PATTERN), let(F.length(line), apply_rules))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found in O(n log n) by sorting their 64-bit hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(hashes, count_repeated_words)
    ).otherwise(0)


def _text_metrics(text: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines_with_words = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_matching_chars(text, _SYMBOLS),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def build_result(lines: Column) -> Column:
        def count_chars(selected_lines: Column) -> Column:
            return F.length(F.array_join(selected_lines.text, ""))

        def count_failures(rule: str) -> Column:
            return (
                F.size(F.filter(lines, lambda line: line.fault == rule))
                .cast("long")
                .alias(f"n_{rule}_lines")
            )

        removed_chars = count_chars(
            F.filter(lines, lambda line: line.fault.isNotNull())
        )
        return F.struct(
            *map(count_failures, ("navigation", "boilerplate", "punctuation")),
            (removed_chars / F.greatest(count_chars(lines), F.lit(1))).alias(
                "lost_share"
            ),
            F.array_join(
                F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
            ).alias("clean_text"),
        )

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("fault")
        )

    return let(F.transform(F.split(text, "\n"), classify_line), build_result)


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, the text with failing lines removed, and a pass/fail flag to each document.

    These metrics cover the full text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur more than once). `base_failed`
    flags text that is too short or too repetitive. The line rules produce `n_navigation_lines`,
    `n_boilerplate_lines`, `n_punctuation_lines`, `lost_share` and `clean_text`. `kept` is true if `base_failed` is
    false and `lost_share` is within its threshold.

    Rows are evaluated independently and in full, so duplicates get the same result. Null text is treated as empty:
    all counts are 0 and the document is rejected. A value exactly at a threshold passes. Empty input returns an
    empty result. Existing columns with the names above are overwritten.
    """
    full_text = null_as_empty(text)
    metrics_col = unique_column_name(docs, "measures")
    cleaning_col = unique_column_name(docs, "cleaning")
    # A generator is evaluated once, whereas a projection's expressions would be re-evaluated by each filter on it.
    assessment = F.struct(
        _text_metrics(full_text).alias(metrics_col),
        _clean_text(full_text, rules).alias(cleaning_col),
    )
    assessed = docs.select("*", F.inline(F.array(assessment)))
    fields = {
        name: F.col(col)[name]
        for col in (metrics_col, cleaning_col)
        for name in assessed.schema[col].dataType.names
    }
    too_repetitive = (
        100 * fields["n_repeat_words"] > rules.max_repeat_percent * fields["n_words"]
    )
    base_failed = (fields["n_words"] < rules.min_words) | too_repetitive
    passed = ~base_failed & (fields["lost_share"] <= rules.max_lost_share)
    return assessed.withColumns(
        fields | {"base_failed": base_failed, "kept": passed}
    ).drop(metrics_col, cleaning_col)
