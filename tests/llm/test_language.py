"""Tests for language identification: held-out accuracy and span detection in mixed-language text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.errors import DataError
from hearthlake.llm import language, queries
from hearthlake.llm.arrays import lengths_to_offsets
from tests.llm.corpus import (
    make_documents_df,
    evaluate_column,
    edge_case_rows,
    write_documents,
)
from tests.support.spark import rows_of

SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
    "ru": "погода хорошая и дети играют с друзьями в саду",
    "hi": "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं",
    "ja": "天気がよくて子供たちは庭で遊んでいます",
    "zh": "天气很好孩子们在花园里和朋友玩",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    return language.train(
        make_documents_df(
            spark,
            [*rows, (1, "unlabelled", None), (2, "123", "digits"), (3, None, "en")],
        )
    )


def test_held_out_accuracy(spark, portal_tables):
    true_labels = dict(
        rows_of(
            spark.read.parquet(f"{portal_tables}/documents.parquet").select(
                "doc_id", "lang"
            )
        )
    )
    predictions = queries.predicted_languages(spark, portal_tables).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "some words", "secret" if zlib.crc32(str(i).encode()) % 4 == 2 else "open")
        for i in range(20)
    ]
    predictions_df = queries.predicted_languages(spark, write_documents(tmp_path, rows))
    assert set(rows_of(predictions_df.select("held_out", "lang_pred", "score"))) == {
        (True, "open", 1),
        (False, "open", 1),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(*[st.integers(-6, 0)] * 2, st.sampled_from([0, -np.inf])),
            max_size=6,
        ),
        max_size=4,
    )
)
def test_viterbi_matches_brute_force_optimum(texts):
    def score_path(words, labels):
        return sum(word[label] for word, label in zip(words, labels)) - 4 * sum(
            a != b for a, b in pairwise(labels)
        )

    scores = np.array([word for words in texts for word in words], np.float32).reshape(
        -1, 3
    )
    offsets = lengths_to_offsets([len(words) for words in texts])
    labels = language.viterbi(scores, offsets, 4)
    for words, start in zip(texts, offsets):
        best_score = max(
            score_path(words, path) for path in product(range(3), repeat=len(words))
        )
        assert score_path(words, labels[start:][: len(words)]) == best_score


def test_detects_spans_in_mixed_language_text(spark, model):
    segments = [
        (lang, SENTENCES[lang]) for lang in ("en", "de", "ru", "en", "hi", "zh")
    ]
    text = "😀 " + ". ".join(sentence for _, sentence in segments)
    (prediction,) = evaluate_column(
        spark, language.identify_language("text", model), [text]
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == segments
    assert prediction["lang"] == "en" and 0.4 < prediction["score"] < 0.6


def test_single_foreign_word_switches_language_only_if_script_differs(spark, model):
    texts = [f"the children are {word} in the garden" for word in ("spielen", "играют")]
    predictions = evaluate_column(
        spark, language.identify_language("text", model), [*texts, "庭で遊んで"]
    )
    assert [
        [span["lang"] for span in prediction["spans"]] for prediction in predictions
    ] == [["en"], ["en", "ru", "en"], ["ja"]]


def test_handles_edge_case_texts(spark, model):
    assert model.languages == tuple(sorted(SENTENCES))
    texts = [
        "Καλημέρα",
        "12 + 3 = 15!",
        "\u0301\u093e",
        "\u0301a",
        *(text for _, text in edge_case_rows()),
    ]
    predictions = evaluate_column(
        spark, language.identify_language("text", model), texts
    )
    for text, prediction in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction["lang"] in (model.languages if has_letter else ["und"])
            and 0 <= prediction["score"] <= has_letter
        )
    assert predictions[0]["score"] == 0
    assert [
        evaluate_column(spark, language.identify_language("text", model), [text])[0]
        for text in texts[:2]
    ] == predictions[:2]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["unlabelled", "empty"])
def test_predicts_undetermined_without_training_labels(
    spark, tmp_path, as_if_large, rows
):
    predictions_df = queries.predicted_languages(spark, write_documents(tmp_path, rows))
    assert rows_of(predictions_df.select("lang_pred", "score")) == [("und", 0)] * len(
        rows
    )


def test_language_filter_drops_rejected_documents(spark, model):
    texts = [SENTENCES["en"], SENTENCES["de"], None, "12345", "Καλημέρα"]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert (
        language.filter_by_language(docs_df, model).collect()
        == docs_df.filter("doc_id < 2").collect()
    )
    assert rows_of(
        language.filter_by_language(docs_df, model, wanted=["de"]).select("doc_id")
    ) == [(1,)]
    assert rows_of(
        language.filter_by_language(docs_df, language.train(docs_df)).select("doc_id")
    ) == [(0,), (1,), (4,)]


def test_train_rejects_too_many_distinct_labels(spark):
    with pytest.raises(DataError, match="values of lang"):
        language.train(
            make_documents_df(
                spark, [(i, "text", str(i)) for i in range(language.MAX_LANGUAGES + 1)]
            )
        )
