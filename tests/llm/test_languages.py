"""Test mixed-language identification on synthetic languages, and accuracy on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from speedmend.llm.languages import LanguageModel, fit_languages, identify_languages
from speedmend.llm.queries import document_languages
from tests.frames import make_df, setting, collect_sorted
from tests.llm.texts import get_values_by_doc_id, generate_words, create_documents_df

SYLLABLES = {"aa": "ba do fi gu ka le mo", "bb": "sch tz ün ei ör le ch"}
SYLLABLES |= {"cc": "да ко ми ру сь", "dd": "qu wy xo ka zh"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language: str, num_words: int, seed: int = 99) -> str:
    return " ".join(generate_words(num_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    rows = [
        (generate_text(language, 300, seed), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_languages(
        make_df(LABELLED_SCHEMA, [*rows, (None, "ee"), (generate_text("aa", 50), None)])
    )


def test_proportions_match_byte_counts_and_exclude_absent_languages(model):
    parts = [
        generate_text("bb", 500),
        generate_text("aa", 350),
        generate_text("cc", 80),
    ]
    [result] = identify_languages(
        create_documents_df([" ".join(parts)]), model
    ).collect()
    sizes = [len(part.encode()) for part in parts]
    assert (model.languages, result.languages, result.lang_pred) == (
        list(SYLLABLES),
        ["bb", "aa", "cc"],
        "bb",
    )
    assert result.proportions == pytest.approx(
        [size / sum(sizes) for size in sizes], abs=0.02
    )
    assert result.score == pytest.approx(result.proportions[0])


def test_detects_all_languages_in_one_document(model):
    parts = {
        "dd": generate_text("dd", 700),
        "bb": generate_text("bb", 400),
        "aa": generate_text("aa", 300),
        "cc": generate_text("cc", 60),
    }
    [result] = identify_languages(
        create_documents_df([" ".join(parts.values())]), model
    ).collect()
    sizes = [len(part.encode()) for part in parts.values()]
    assert result.languages == list(parts)
    assert result.proportions == pytest.approx(
        [size / sum(sizes) for size in sizes], abs=0.02
    )


def test_fit_with_many_labels_is_independent_of_partitioning():
    scripts = {
        f"l{label_id:03}": " ".join(chr(0x4E00 + 5 * label_id + i) for i in range(5))
        for label_id in range(100)
    }
    rows = [
        (" ".join(generate_words(30, seed, scripts[label])), label)
        for seed in range(2)
        for label in scripts
    ]
    docs = make_df(LABELLED_SCHEMA, rows)
    with setting("spark.sql.execution.arrow.maxBytesPerBatch", "2k"):
        coalesced_model = fit_languages(docs.coalesce(1))
    assert (
        coalesced_model.log_probabilities
        == fit_languages(docs.repartition(8, "lang")).log_probabilities
    ).all()
    assert (
        identify_languages(docs.coalesce(1), coalesced_model)
        .where("lang != lang_pred")
        .collect()
        == []
    )


def test_penalty_controls_detection_of_short_foreign_spans(model):
    docs = create_documents_df([f"{generate_text('aa', 200)} {generate_text('dd', 8)}"])
    assert get_values_by_doc_id(identify_languages(docs, model), "languages") == [
        ["aa", "dd"]
    ]
    assert get_values_by_doc_id(
        identify_languages(docs, model, penalty=500), "languages"
    ) == [["aa"]]


def test_long_text_is_not_truncated(model):
    docs = create_documents_df(
        [f"{generate_text('aa', 100_000)} {generate_text('dd', 200_000).upper()}"]
    )
    assert get_values_by_doc_id(identify_languages(docs, model), "languages") == [
        ["dd", "aa"]
    ]


def test_score_is_independent_of_other_rows(model):
    texts = [
        f"{generate_text('aa', num_words)} {generate_text('dd', 9 - num_words)}"
        for num_words in range(9)
    ]
    coalesced = identify_languages(create_documents_df(texts * 2).coalesce(1), model)
    repartitioned = identify_languages(create_documents_df(texts).repartition(9), model)
    assert get_values_by_doc_id(coalesced, "score") == pytest.approx(
        get_values_by_doc_id(repartitioned, "score") * 2, abs=1e-12
    )


def test_handles_non_alphabetic_text_column_collisions_and_empty_input(model):
    docs = create_documents_df([None, "", "12 + 3!", "😀 ²", "Ж"]).selectExpr(
        "*", "'x' AS score", "'y' AS verdict"
    )
    *no_letters, single_letter = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "verdict"
    )
    assert no_letters == [(doc_id, "und", 0, "y") for doc_id in range(4)]
    assert single_letter[1] == "cc" and 0 < single_letter[2] < 1
    assert identify_languages(docs.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined():
    tied_model = fit_languages(
        make_df(LABELLED_SCHEMA, [("same text", "yy"), ("same text", "xx")])
    )
    assert collect_sorted(
        identify_languages(create_documents_df(["same"]), tied_model),
        "lang_pred",
        "score",
    ) == [("xx", 0.5)]
    empty_model = fit_languages(make_df(LABELLED_SCHEMA, []))
    assert collect_sorted(
        identify_languages(create_documents_df(["same"]), empty_model),
        "lang_pred",
        "languages",
    ) == [("und", [])]


def test_rejects_too_many_labels():
    with pytest.raises(ValueError, match="labels"):
        fit_languages(
            make_df(LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, documents, tmp_path
):
    true_labels = dict(documents.select("doc_id", "lang").collect())
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    mislabelled = documents.withColumn(
        "lang", F.when(F.col("doc_id").isin(held_out), "zz").otherwise(F.col("lang"))
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(true_labels)
        and {row.doc_id for row in predictions if row.held_out} == held_out
    )
    assert all(0 <= row.score <= 1 and "zz" not in row.languages for row in predictions)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ) >= 0.98 * len(held_out)
