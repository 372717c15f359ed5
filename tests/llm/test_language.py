"""Tests for language identification on held-out texts."""

from functools import reduce

import numpy as np
import pytest

from racelake.llm import language
from racelake.llm.language import drop_rejected, fit, identify_languages, ngram_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import get_physical_plan, rows

TRAINED_LANGUAGES = ["aa", "bb", "cc"]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        make_documents_df(spark, make_clean_rows(600) + EDGE_CASE_ROWS),
        sample_per_language=100,
    )


def test_ngram_counts_ignore_case_and_non_letters():
    assert all(
        map(np.array_equal, ngram_counts("ab cé"), ngram_counts("12 AB,\n--CÉ!"))
    )
    assert ngram_counts("ab cé")[1].sum() == 6 + 6 + 5


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = ngram_counts(generate_text(1))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert all(map(np.array_equal, ngram_counts(generate_text(1)), expected))


def test_each_language_has_multiple_unit_norm_centroids(model):
    centroids, languages, _ = model.block(0)
    assert sorted(set(languages)) == TRAINED_LANGUAGES and all(
        languages.count(lang) > 1 for lang in TRAINED_LANGUAGES
    )
    assert np.linalg.norm(centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_predictions_match_brute_force_nearest_centroid(spark, model):
    def count_ngrams(text):
        normalized = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
        ngrams = [
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(n == 1, len(normalized) - n + 1)
        ]
        hashes = [
            reduce(
                lambda acc, char: (acc + ord(char) * (char != " ")) * 0x9E3779B1,
                ngram,
                1,
            )
            for ngram in ngrams
        ]
        return np.bincount([(h % 2**32) >> 17 for h in hashes], minlength=2**15)

    doc_freqs = sum(count_ngrams(text) > 0 for _, text, _, _ in make_clean_rows(30))
    small_model = fit(make_documents_df(spark, make_clean_rows(30)))
    assert small_model.idf == pytest.approx(1 + np.log(31 / (1 + doc_freqs)), rel=1e-5)
    texts = [
        f"{generate_text(doc_id, 9, 'aa')} {generate_text(doc_id, 1 + doc_id, 'bcd'[doc_id % 3] * 2)}"
        for doc_id in range(24)
    ]
    centroids, languages, _ = model.block(0)
    for doc_id, lang, score, _ in rows(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    ):
        counts = count_ngrams(texts[doc_id])
        tfidf = np.where(counts, 1 + np.log(np.maximum(counts, 1)), 0) * model.idf
        cosines = tfidf @ centroids / np.linalg.norm(tfidf)
        assert (lang, score) == (
            languages[cosines.argmax()],
            pytest.approx(cosines.max(), abs=1e-5),
        )


def test_rejection_radius_shrinks_gradually_with_sample_count():
    radii = [
        language._compute_rejection_radii({5: (0.5, n_samples)})[5]
        for n_samples in range(200)
    ]
    assert radii[0] == pytest.approx(language.MAX_RADIUS) and radii[-1] < 0.53
    assert all(0 < step < 0.05 for step in -np.diff(radii))


def test_unseen_texts_are_identified_despite_wrong_labels(spark, model):
    unseen_rows = [
        (
            doc_id,
            generate_text(doc_id, 4 + doc_id % 200, TRAINED_LANGUAGES[doc_id % 3]),
            "aa",
            "web",
        )
        for doc_id in range(1000, 1300)
    ]
    predictions = identify_languages(
        make_documents_df(spark, unseen_rows), model
    ).collect()
    assert (
        sum(row.lang_pred == TRAINED_LANGUAGES[row.doc_id % 3] for row in predictions)
        >= 298
    )
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_outliers_are_rejected_but_still_get_a_prediction(spark, model):
    # Texts in an unseen script, and synthetic gibberish in a known script.
    outlier_rows = [
        (1, generate_text(1, 100, "dd")),
        (2, generate_text(2, 5000, "dd")),
        (3, "qwk xzv jjq wyx kkf vvw " * 30),
    ]
    assert all(
        row.rejected and row.lang_pred in TRAINED_LANGUAGES
        for row in identify_languages(
            make_documents_df(spark, outlier_rows), model
        ).collect()
    )


def test_udf_is_evaluated_once_without_shuffle(spark, model):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (
        identify_languages(docs_df, model).where("score > 0.5"),
        drop_rejected(docs_df, model),
    ):
        assert get_physical_plan(result_df).count(
            ") ArrowEvalPython"
        ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (908, "12 + 3 = 15 😀")])
    predictions = rows(identify_languages(docs_df, model))
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0, True) for doc_id in (None, 900, 901, 902, 908)
    ]
    assert [
        (lang, rejected)
        for doc_id, lang, _, rejected in predictions
        if doc_id in (904, 907)
    ] == [("aa", False)] * 4
    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.columns == docs_df.columns
    assert rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id, _, _, rejected in predictions if not rejected
    ]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit(make_documents_df(spark, []))
    assert rows(identify_languages(make_documents_df(spark, []), empty_model)) == []
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "a"), (2, "1")]), empty_model)
    ) == [(1, "und", 0, False), (2, "und", 0, True)]


def test_ties_are_broken_alphabetically_by_language(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    assert rows(identify_languages(docs_df, fit(docs_df)), "lang_pred") == [
        ("yy",),
        ("yy",),
    ]


def test_multi_block_model_distinguishes_300_languages(spark):
    docs_df = make_documents_df(
        spark,
        [
            *(
                (doc_id, generate_text(doc_id, 30), f"l{doc_id}")
                for doc_id in range(300)
            ),
            (300, None, "l0"),
        ],
    )
    large_model = fit(docs_df)
    assert large_model.blocks > 1
    assert rows(identify_languages(docs_df, large_model), "doc_id", "lang_pred") == [
        *((doc_id, f"l{doc_id}") for doc_id in range(300)),
        (300, "und"),
    ]
    assert rows(drop_rejected(docs_df, large_model)) == rows(
        docs_df.where("text IS NOT NULL")
    )


def test_learns_language_from_one_heavily_duplicated_row(spark):
    docs_df = make_documents_df(
        spark,
        [(1, generate_text(1, 60, lang), lang) for lang in [*TRAINED_LANGUAGES, "dd"]],
    )
    fitted_model = fit(
        docs_df.selectExpr("*", "explode(sequence(1, 3000))"), sample_per_language=10
    )
    assert rows(identify_languages(docs_df, fitted_model), "lang_pred", "rejected") == [
        (lang, False) for lang in [*TRAINED_LANGUAGES, "dd"]
    ]
