"""Language identification for monolingual and mixed-language documents.

Each language is modelled as a distribution over byte 4-grams, and each document as a sequence of short monolingual
spans. Expectation-maximisation (EM) estimates the language proportions from the spans' n-gram likelihoods. A
language is included in a document's mixture only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    pad_texts,
    iter_slices,
    utf8_bytes,
)
from speedmend.llm.columns import unique_column_name

UNDETERMINED = "und"

_NGRAM_BYTES = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_SPAN_NGRAMS = 32
_BACKGROUND_WEIGHT = 0.01
_MAX_EM_STEPS = 50
_EM_TOLERANCE = 1e-3
_SLICE_BYTES = 1 << 19
_MAX_BUFFERED_LABELS = 64
_SPACE = ord(" ")
# Non-alphabetic ASCII carries little language signal, so it is mapped to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "languages": "array<string>",
    "proportions": "array<double>",
}


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of each n-gram hash bucket. Uses one megabyte per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return the hash bucket of the n-gram ending at each byte, plus per-text offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(pad_texts(texts, " ", " ")))
    normalized = _BYTE_NORMALIZATION_TABLE.take(data)
    keep_mask = (normalized != _SPACE) | (np.roll(normalized, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    byte_values = normalized[keep_mask].astype(np.uint32)
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    ngrams = byte_values.copy()
    for shift in range(1, _NGRAM_BYTES):
        byte_values = np.roll(byte_values, 1)
        byte_values[offsets[:-1]] = 0
        ngrams |= byte_values << (8 * shift)
    return ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per label and bucket, flushing early when too many labels are buffered."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            label, histogram = counts.popitem()
            buckets = np.flatnonzero(histogram)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(label, len(buckets)),
                    "bucket": buckets,
                    "n": histogram[buckets],
                }
            )

    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), _SLICE_BYTES
            ):
                counts[language.as_py()] += np.bincount(
                    _hash_ngrams(texts)[0], minlength=_BUCKETS
                )
            if len(counts) > _MAX_BUFFERED_LABELS:
                yield from flush_counts()
    yield from flush_counts()


def _pack_frequencies(totals: pa.Table) -> pa.Table:
    """Pack one language's counts (at most one row per bucket) into a single row of relative frequencies."""
    frequencies = np.zeros(_BUCKETS, np.float32)
    counts = totals["n"].to_numpy()
    frequencies[totals["bucket"].to_numpy()] = counts / counts.sum()
    return pa.table({"lang": totals["lang"][:1], "shares": [frequencies.tobytes()]})


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_languages: int = 200
) -> LanguageModel:
    """Fit a language identification model on the n-gram counts of the labelled documents.

    Rows with a null text or label are ignored, and duplicate rows are all counted. Model size depends only on the
    number of distinct labels. Raises ValueError if that number exceeds `max_languages`.
    """
    limit_batch_bytes(docs.sparkSession)
    labelled = docs.select(
        F.make_valid_utf8(text).alias("text"), F.col(lang).cast("string").alias("lang")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    packed = totals.groupBy("lang").applyInArrow(
        _pack_frequencies, "lang string, shares binary"
    )
    frequencies_by_language = dict(packed.take(max_languages + 1))
    if len(frequencies_by_language) > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} different labels")

    languages = sorted(frequencies_by_language)
    rows = (
        np.frombuffer(frequencies_by_language.pop(language), np.float32)
        for language in languages
    )
    frequencies = np.fromiter(rows, (np.float32, _BUCKETS), len(languages))
    # Smooth with a shared background distribution so that an unseen n-gram is equally unlikely in every language.
    background = (frequencies.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
    frequencies *= 1 - _BACKGROUND_WEIGHT
    frequencies += _BACKGROUND_WEIGHT * background
    return LanguageModel(languages, np.log(frequencies, out=frequencies))


class Spans:
    """A batch of texts split into spans, with per-language likelihoods relative to each span's maximum."""

    def __init__(self, texts: pa.Array, log_probabilities: np.ndarray) -> None:
        buckets, offsets = _hash_ngrams(texts)
        lengths = np.diff(offsets)
        self.counts = -(-lengths // _SPAN_NGRAMS)
        self._firsts = lengths_to_offsets(self.counts)[:-1]
        text_idx = np.repeat(np.arange(len(texts)), self.counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - self._firsts[text_idx])
            * lengths[text_idx]
            // self.counts[text_idx]
        )
        # Divide by the n-gram length because overlapping n-grams count each byte multiple times.
        log_likelihoods = (
            np.stack(
                [
                    np.add.reduceat(row.take(buckets), starts)
                    for row in log_probabilities
                ]
            )
            / _NGRAM_BYTES
        )
        self._logs = (log_likelihoods - log_likelihoods.max(axis=0)).astype(np.float64)
        self._likelihoods = np.exp(self._logs)

    def monolingual(self) -> np.ndarray:
        """Return the log-likelihood of each text (column) under each single language (row)."""
        return np.add.reduceat(self._logs, self._firsts, axis=1)

    def fit_mixture(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in `language_mask` and return each text's proportions and log-likelihood.

        Convergence is checked per text, so results do not depend on the other texts in the batch.
        """
        proportions = language_mask / language_mask.sum(axis=0)
        active_idx = np.arange(len(self.counts))
        likelihoods = self._likelihoods
        for _ in range(_MAX_EM_STEPS):
            counts = self.counts[active_idx]
            joint = likelihoods * np.repeat(proportions[:, active_idx], counts, axis=1)
            updated = (
                np.add.reduceat(
                    joint / joint.sum(axis=0), lengths_to_offsets(counts)[:-1], axis=1
                )
                / counts
            )
            unconverged = (
                np.abs(updated - proportions[:, active_idx]).max(axis=0) > _EM_TOLERANCE
            )
            proportions[:, active_idx] = updated
            if not unconverged.any():
                break
            active_idx = active_idx[unconverged]
            likelihoods = likelihoods.compress(np.repeat(unconverged, counts), axis=1)
        mixture_likelihoods = (
            self._likelihoods * np.repeat(proportions, self.counts, axis=1)
        ).sum(axis=0)
        return proportions, np.add.reduceat(np.log(mixture_likelihoods), self._firsts)


def _select_mixture(spans: Spans, penalty: float) -> np.ndarray:
    """Return each text's proportions for the top-k language mixture with the best penalised log-likelihood.

    The search stops for a text once even the all-language likelihood cannot offset the penalty for another language.
    """
    full_proportions, upper_bound = spans.fit_mixture(
        np.ones_like(spans.monolingual(), bool)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    cost_per_language = penalty + 0.5 * np.log(spans.counts)
    best_score = np.full(len(spans.counts), -np.inf)
    best_mixture = full_proportions
    for k in range(1, len(ranks) + 1):
        can_improve = upper_bound - k * cost_per_language > best_score
        if not can_improve.any():
            break
        proportions, log_likelihood = spans.fit_mixture(
            ranks < np.where(can_improve, k, 1)
        )
        score = np.where(can_improve, log_likelihood - k * cost_per_language, -np.inf)
        best_score, best_mixture = np.maximum(best_score, score), np.where(
            score > best_score, proportions, best_mixture
        )
    return best_mixture


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    spans = Spans(texts, model.log_probabilities)
    proportions = _select_mixture(spans, penalty)
    monolingual_scores = spans.monolingual()
    order = np.argsort(-proportions, axis=0, kind="stable")
    primary_idx = order[0]
    text_idx = np.arange(len(texts))
    excluded_score = np.logaddexp.reduce(
        np.where(proportions == 0, monolingual_scores, -np.inf), axis=0
    )
    confidence = np.exp(
        -np.logaddexp(0, excluded_score - monolingual_scores[primary_idx, text_idx])
    )

    sorted_proportions = np.take_along_axis(proportions, order, axis=0).T
    is_detected = (sorted_proportions > 0) & has_letter[:, None]
    offsets = lengths_to_offsets(is_detected.sum(axis=1))
    fields = [
        labels.take(np.where(has_letter, primary_idx, len(model.languages))),
        pa.array(
            np.where(
                has_letter,
                np.minimum(proportions[primary_idx, text_idx] * confidence, 1),
                0,
            )
        ),
        pa.ListArray.from_arrays(offsets, labels.take(order.T[is_detected])),
        pa.ListArray.from_arrays(offsets, sorted_proportions[is_detected]),
    ]
    return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 4.0
) -> DataFrame:
    """Add the `languages` detected in each document's full text and their `proportions`, in descending order.

    Any number of languages may be detected, each costing `penalty` in log-likelihood on top of the Bayesian
    information criterion (BIC) penalty. `lang_pred` is the language with the largest proportion. `score`, from 0 to
    1, is that proportion times the probability of `lang_pred` relative to the languages outside the mixture.

    Texts that are null or have no letters get 'und', score 0 and no languages, as do all texts if the model is
    empty. Ties are broken by language name. Rows are scored independently, so duplicates get the same result, and
    empty input gives empty output. Existing columns with any of the four output names are overwritten.
    """
    if not model.languages:
        defaults = zip(
            _PREDICTION_FIELDS.items(),
            [F.lit(UNDETERMINED), F.lit(0), F.array(), F.array()],
        )
        return docs.withColumns(
            {name: value.cast(dtype) for (name, dtype), value in defaults}
        )
    limit_batch_bytes(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    )
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _identify_batch(chunk, local_model, penalty)
                for chunk in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    prediction_col = unique_column_name(docs, "verdict")
    # Mark the UDF nondeterministic to prevent predicate pushdown, which would run the model a second time.
    scored = docs.withColumn(
        prediction_col, identify.asNondeterministic()(F.make_valid_utf8(text))
    )
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in _PREDICTION_FIELDS}
    ).drop(prediction_col)
