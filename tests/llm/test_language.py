"""Tests for language identification on synthetic languages and held-out sample documents."""

from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from hirevault.llm.char_ngrams import count_ngrams
from hirevault.llm.language import (
    fit_language_model,
    filter_by_language,
    select_lowest_digests,
    with_language,
)
from hirevault.llm.queries import language_id
from hirevault.llm.softmax import Ftrl, fit_temperature, log_softmax
from tests.llm.corpus import assert_keeps_other_columns, documents, make_text
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.shuffles import measure_shuffle_rows

ALPHABETS = {"aa": "abcdeio", "bb": "aeioxyz", "cc": "абвгде"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_text(40, i, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(30)
    ]
    rows += [rows[0]] * 50 + [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "unlabelled", None),
    ]
    return fit_language_model(
        documents(spark, rows, "lang STRING"), max_examples=60, epochs=2
    )


def test_counts_ngrams_per_text():
    texts = ["Abab, AB!", "", "1 2", "İß字"]
    normalized_texts = [" abab ab ", " ", " ", " iß字 "]
    counts = count_ngrams(pa.array(texts), 3)
    for index, text in enumerate(normalized_texts):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.of(index)[1]) == sorted(expected.values())
        assert list(counts.of(index)[0]) == list(
            count_ngrams(pa.array([text]), 3).features
        )


def test_l1_penalty_keeps_uninformative_feature_weights_at_zero():
    optimizer = Ftrl(l1=1.0)
    state = np.zeros((2, 3, 2))
    for label in [0, 1] * 50:
        optimizer.step(state, np.array([label, 2]), np.ones(2), label)
    weights = optimizer.weights(state)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2].any()


def test_calibration_recovers_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 6, (4000, 3))
    labels = np.array(
        [rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits / 3))]
    )
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_full_text_and_marks_non_alphabetic_text_undetermined(spark, model):
    cases = [
        (make_text(6, "new", alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ]
    cases += [
        (
            f"{make_text(2000, 1, ALPHABETS['aa'])} {make_text(40_000, 1, 'xyzxyzo')}",
            "bb",
        )
    ]
    cases += [(text, "und") for text in (None, "", "12 + 3 😀")]
    rows = with_language(
        documents(spark, [(None, text) for text, _ in cases * 2]), model
    ).collect()
    assert model.languages == tuple(ALPHABETS)
    assert_keeps_other_columns(rows)
    assert_same_rows([(row.text, row.lang_pred) for row in rows], cases * 2)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_filter_drops_unwanted_or_unknown_languages_and_non_alphabetic_text(
    spark, model
):
    texts = [
        *(
            make_text(30, "new", alphabet)
            for alphabet in (*ALPHABETS.values(), "αβγδε")
        ),
        "1",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    filtered_df = filter_by_language(docs_df, model, min_score=0.6, wanted=["aa", "cc"])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,), (2,)]


def test_untrained_model_drops_only_non_alphabetic_text(spark):
    docs_df = documents(
        spark, [(1, "text", None), (2, "2", "aa"), (3, None, None)], "lang STRING"
    )
    untrained_model = fit_language_model(docs_df)
    assert (
        collect_sorted_rows(
            with_language(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == [(1,)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_export):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_export, "documents")
    }
    held_out_rows = [
        row for row in language_id(spark, medium_export).collect() if row.held_out
    ]
    accuracy = mean(row.lang_pred == true_labels[row.doc_id] for row in held_out_rows)
    assert accuracy > 0.98
    assert mean(row.score for row in held_out_rows) == pytest.approx(accuracy, abs=0.02)


def test_samples_majority_language_without_full_shuffle(spark):
    digests_df = spark.range(50_000).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "xxhash64(id) AS digest"
    )
    sampled_df = select_lowest_digests(digests_df, {"rare": 7, "common": 49_993}, 1500)
    assert measure_shuffle_rows(spark, sampled_df.collect) < 5000
    ranked_df = digests_df.selectExpr(
        "*", "rank() OVER (PARTITION BY lang ORDER BY digest) AS place"
    )
    assert sorted(sampled_df.collect()) == sorted(
        ranked_df.filter("place <= 1500").collect()
    )
