"""Tests for text normalisation and term counting. All review texts, including malformed ones, are synthetic."""

import sys
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.functions import text
from starsift.functions.term_batches import (
    MAX_ROWS_PER_BATCH,
    find_terms,
    get_group_first_indices,
)
from starsift.operators import terms, tfidf
from starsift.sources.tables import read_stop_words, stop_words as stop_words_of
from tests import awkward, plain
from tests.builders import STOP_WORDS, make_dataframe, make_stored_row


def reviews(spark, texts, **overrides):
    rows = [
        make_stored_row(str(index), review_text=body, **overrides)
        for index, body in enumerate(texts)
    ]
    return make_dataframe(spark, "review_predictions", rows)


@pytest.mark.parametrize(
    ("title", "body", "clean_text", "model_text"),
    [
        (
            None,
            "Not good! Visit https://example.com",
            "not good visit",
            "not good visit",
        ),
        ("Bad", "This is not useful", "bad this is not useful", "bad not useful"),
        (
            "",
            "www.a.example\N{NO-BREAK SPACE}Never again",
            "never again",
            "never again",
        ),
        ("The", "café's www. http://", "the caf s www http", "caf s www http"),
        (None, "\n", "", ""),
    ],
)
def test_removes_urls_punctuation_and_stop_words_but_keeps_negations(
    spark, title, body, clean_text, model_text
):
    row = terms.with_model_text(
        reviews(spark, [body], review_title=title), STOP_WORDS
    ).first()
    assert (row.clean_text, row.model_text) == (clean_text, model_text)


@pytest.mark.parametrize(
    "stop_words", [[], ["don't", "') OR ('", "\\", "GREAT", "two words", ""]]
)
def test_ignores_stop_words_that_are_not_valid_tokens(spark, stop_words):
    row = terms.with_model_text(
        reviews(spark, ["Great two words"], review_title=None), stop_words
    ).first()
    assert row.model_text == "great two words"


def test_lowercasing_and_url_boundaries_follow_unicode_rules(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 8)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    body = " ".join(f"a{character}b www.x{character}y" for character in characters)
    assert reviews(spark, [body]).select(text.words("review_text")).first()[
        0
    ] == plain.words(body)


@settings(deadline=None)
@given(st.lists(st.text("ab1 .\né日", max_size=30), max_size=8), st.integers(0, 2))
def test_batch_term_counts_match_per_document_counts(texts, offset):
    batch_terms = find_terms(pa.array(texts, pa.string())[offset:], ["ab"])
    term_counts = [Counter() for _ in texts[offset:]]
    for row_index, term_id, count in zip(*batch_terms.counted()):
        term_counts[row_index][batch_terms.terms[term_id].as_py()] = count
    assert term_counts == [plain.terms(body, ["ab"]) for body in texts[offset:]]


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from(["a", "", None])] * 2), min_size=1))
def test_batch_grouping_is_null_safe(rows):
    keys = [pa.array(column, pa.string()) for column in zip(*rows)]
    assert list(get_group_first_indices(keys, len(rows))) == [
        rows.index(row) for row in rows
    ]


def test_terms_exceeding_batch_size_are_not_truncated(spark):
    body = " ".join(f"w{index}" for index in range(MAX_ROWS_PER_BATCH))
    terms_df = terms.terms_per_review(reviews(spark, [body, ""]), "review_text", [])
    assert (
        terms_df.selectExpr("count(DISTINCT term)", "sum(occurrences)").first()
        == (2 * MAX_ROWS_PER_BATCH - 1,) * 2
    )


def test_term_totals_are_independent_of_batching(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = awkward.TEXTS * 3
    totals = terms.term_totals(
        reviews(spark, texts).coalesce(2), "review_text", STOP_WORDS
    ).collect()

    documents = [
        plain.terms(body, STOP_WORDS) + Counter([terms.ALL_DOCUMENTS]) for body in texts
    ]
    assert {row.term: row.occurrences for row in totals} == sum(documents, Counter())
    assert {row.term: row.review_count for row in totals} == Counter(
        term for doc in documents for term in doc
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([], []),
        (["Poor product"], ["poor", "poor product", "product"]),
        (["Poor product", ""], ["poor", "poor product", "product"]),
        (["Poor product", "!"], []),
        (["Poor product", "Lid leaks"], []),
        (
            ["Very poor product", "Poor product", "not good product"],
            ["product", "poor", "poor product"],
        ),
        (["leaks " * 50 + "lid", "lid"], ["lid"]),
    ],
)
def test_complaint_term_must_occur_in_two_reviews_unless_only_one_exists(
    spark, texts, expected
):
    terms_df = terms.complaint_terms(
        reviews(spark, texts, sentiment="Negative"), STOP_WORDS
    )
    assert [row.term for row in sorted(terms_df.collect())] == expected


def test_capped_vocabulary_keeps_most_frequent_terms_with_alphabetical_tiebreak(spark):
    texts = ["zz", "zz", "zz", "bb", "bb", "cc", "cc", "aa aa aa aa", ""]
    vocabulary_df = tfidf.vocabulary_table(
        reviews(spark, texts), "review_text", [], max_terms=2
    )
    assert sorted(vocabulary_df.select("term", "feature_index").collect()) == [
        ("bb", 0),
        ("zz", 1),
    ]


def test_reads_stop_words_from_text_file(spark, tmp_path):
    (tmp_path / "words.txt").write_text("the\n\n and \n")
    assert read_stop_words(spark, tmp_path / "words.txt") == ["and", "the"]


def test_default_stop_words_remove_common_words_but_keep_negations(spark, tmp_path):
    default_stop_words = stop_words_of(spark, tmp_path)
    row = terms.with_model_text(
        reviews(spark, ["This is not useful"], review_title="Bad"), default_stop_words
    ).first()
    assert row.model_text == "bad not useful"
    complaints_df = reviews(
        spark,
        ["Very poor product", "Poor product", "not good product"],
        sentiment="Negative",
    )
    term_rows = sorted(
        terms.complaint_terms(complaints_df, default_stop_words).collect()
    )
    assert [row.term for row in term_rows] == ["product", "poor", "poor product"]


def test_default_stop_words_use_sklearn_and_log_fallback_when_missing(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setitem(
        sys.modules,
        "sklearn.feature_extraction.text",
        SimpleNamespace(ENGLISH_STOP_WORDS={"b", "a"}),
    )
    assert stop_words_of(spark, tmp_path) == ["a", "b"] and not caplog.text
    monkeypatch.setitem(sys.modules, "sklearn.feature_extraction.text", None)
    assert len(stop_words_of(spark, tmp_path)) == 181 and "not installed" in caplog.text
