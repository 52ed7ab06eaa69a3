"""Tests for the cleaning rules that transform raw export rows into reviews."""

import hashlib
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from starsift.errors import InputError
from starsift.functions.parsing import parse_iso_date
from starsift.functions.rows import fingerprint
from starsift.operators import cleaning
from starsift.plans import exports
from tests.builders import make_arrow_table, make_dataframe, make_raw_row, write_tables
from tests.compare import assert_same_rows


def clean(spark, rows):
    return cleaning.clean(make_dataframe(spark, "review_export", rows)).collect()


def parse_dates(spark, texts):
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", parse_iso_date("text"))
    return dict(parsed_df.collect())


def test_maps_valid_ratings_to_sentiment_and_rejects_invalid_ratings(spark):
    ratings = [
        "1",
        "2.0",
        " 3 ",
        "4",
        "5",
        "4.5",
        "0",
        "6",
        "bad",
        "NaN",
        "5d",
        "",
        None,
    ]
    cleaned_rows = clean(
        spark, [make_raw_row(reviews_rating=rating) for rating in ratings]
    )
    labels = sorted((row.rating, row.sentiment) for row in cleaned_rows)
    assert labels == [
        (1, "Negative"),
        (2, "Negative"),
        (3, "Neutral"),
        (4, "Positive"),
        (5, "Positive"),
    ]


def test_timestamps_parse_to_utc_date(spark):
    rng = random.Random(3)
    timezones = [
        timezone(timedelta(minutes=minutes))
        for minutes in range(-14 * 60, 14 * 60 + 1, 15)
    ]
    midnights = [datetime(2024, month, 1, tzinfo=UTC) for month in (1, 3, 11)]
    timestamps = [
        midnight + timedelta(seconds=s)
        for midnight in midnights
        for s in (-0.5, 0, 1, rng.randrange(86_400))
    ]
    expected = {
        ts.astimezone(tz).isoformat(): ts.date()
        for ts in timestamps
        for tz in timezones
    }
    expected["2019-03-25T00:00:00.000Z"] = date(2019, 3, 25)
    assert parse_dates(spark, expected) == expected


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    texts = [
        "2023-02-29",
        "2024-04-31T10:00:00+02:00",
        "2024-03-25T24:00:00",
        "2024-3-5",
        "25.03.2024",
        "2024",
        None,
    ]
    assert set(parse_dates(spark, texts).values()) == {None}


def test_review_id_hashes_natural_key_and_skips_null_product_id(spark):
    cleaned_rows = clean(
        spark,
        [make_raw_row(name=" Kettle "), make_raw_row(id=None), make_raw_row(id="")],
    )
    keys = [
        f"{prefix}Kettle||Nice||Great kettle||5.0||2024-03-25"
        for prefix in ("P1||", "", "||")
    ]
    assert {row.review_id for row in cleaned_rows} == {
        hashlib.sha256(key.encode()).hexdigest() for key in keys
    }


def test_removes_duplicates_but_keeps_same_review_id_for_different_usernames(spark):
    cleaned_rows = clean(
        spark,
        [
            make_raw_row(),
            make_raw_row(),
            make_raw_row(brand=" Acme "),
            make_raw_row(reviews_username=""),
        ],
    )
    assert len(cleaned_rows) == 2 and cleaned_rows[0] == cleaned_rows[1]


def test_empty_text_check_trims_only_spaces(spark):
    cleaned_rows = clean(
        spark,
        [make_raw_row(reviews_text=text) for text in (None, "", "  ", "\n", " \t ")],
    )
    assert sorted(row.review_text for row in cleaned_rows) == ["\t", "\n"]


def test_fingerprints_distinguish_rows_with_identical_concatenation(spark):
    values = [
        None,
        "",
        "a",
        "aa",
        ":",
        "\xff",
        "\xfe",
        "\N{REPLACEMENT CHARACTER}",
        "\x00",
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert pairs_df.select(fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_cleaning_does_not_depend_on_ansi_mode(spark, awkward_dir, set_conf):
    ansi_df = exports.clean_reviews(spark, awkward_dir)
    set_conf("spark.sql.ansi.enabled", False)
    assert_same_rows(exports.clean_reviews(spark, awkward_dir), ansi_df)


def test_missing_required_column_is_named_in_error(spark, tmp_path):
    pq.write_table(
        make_arrow_table("review_export", [make_raw_row()]).drop_columns("brand"),
        tmp_path / "review_export.parquet",
    )
    with pytest.raises(InputError, match="lacks the columns brand"):
        exports.clean_reviews(spark, tmp_path)


def test_rejected_rows_are_quarantined_unchanged_with_first_failure_reason(
    spark, tmp_path
):
    current_rows = [
        make_raw_row(),
        make_raw_row(reviews_text="", reviews_rating="x", brand=" Acme"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        review_export=current_rows,
        legacy_export=[make_raw_row(name=None)],
    )
    exports.cleaning_funnel(spark, data_dir, tmp_path / "out")

    rejected_rows = pq.read_table(tmp_path / "out/quarantine/rejected_rows").to_pylist()
    assert sorted(
        (row["export_name"], row["reason"], row["brand"]) for row in rejected_rows
    ) == [
        ("legacy_export", "empty_product", "Acme"),
        ("review_export", "empty_text", " Acme"),
    ]
