"""Tests that the stratified split has exact sizes and depends only on the keys and seed."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.errors import InputError
from starsift.operators import splitting
from starsift.plans import modelling


def make_labelled_df(spark, num_rows: int):
    label_expr = "CASE WHEN id % 50 = 0 THEN 'Neutral' WHEN id % 7 = 0 THEN 'Negative' ELSE 'Positive' END"
    return spark.range(num_rows).selectExpr(
        "string(id) AS review_id", f"{label_expr} AS sentiment"
    )


def get_training_ids(reviews_df, **split_kwargs) -> set[str]:
    split = splitting.stratified_split(reviews_df, **split_kwargs)
    return {row.review_id for row in reviews_df.filter(split.is_training).collect()}


def test_quotas_use_largest_remainder_with_alphabetical_tiebreak():
    label_counts = {"Negative": 1_581, "Neutral": 1_206, "Positive": 25_545}
    assert splitting.training_quotas(label_counts) == {
        "Negative": 1_265,
        "Neutral": 965,
        "Positive": 20_435,
    }
    assert splitting.training_quotas({"c": 1, "b": 1, "a": 1}) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }


@given(st.dictionaries(st.text(), st.integers(1, 10**13), min_size=1))
def test_quotas_sum_to_eighty_percent_and_are_proportional(label_counts):
    quotas = splitting.training_quotas(label_counts)
    total = sum(label_counts.values())
    assert sum(quotas.values()) == total * 4 // 5
    assert all(
        abs(quotas[label] * total - count * (total * 4 // 5)) < total
        for label, count in label_counts.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_split_assigns_each_review_once_and_meets_label_quotas(spark, request, tables):
    rows = modelling.stratified_split(spark, request.getfixturevalue(tables)).collect()
    assert len({row.review_id for row in rows}) == len(rows)
    quotas = splitting.training_quotas(Counter(row.sentiment for row in rows))
    assert Counter(
        row.sentiment for row in rows if row.split_name == "train"
    ) == Counter(quotas)


@pytest.mark.parametrize("sortable_rows", [splitting.SORTABLE_ROWS, 1])
def test_histogram_selection_matches_full_sort(spark, monkeypatch, sortable_rows):
    monkeypatch.setattr(splitting, "SORTABLE_ROWS", sortable_rows)
    reviews_df = make_labelled_df(spark, 30_001)
    sorted_rows = sorted(
        reviews_df.selectExpr(
            "shiftrightunsigned(xxhash64(42L, review_id), 4)", "*"
        ).collect()
    )
    quotas = splitting.training_quotas(Counter(row.sentiment for row in sorted_rows))
    expected_ids = [
        [row.review_id for row in sorted_rows if row.sentiment == label][:quota]
        for label, quota in quotas.items()
    ]
    assert get_training_ids(reviews_df) == set().union(*expected_ids)


def test_split_depends_on_seed_not_row_order(spark):
    reviews_df = make_labelled_df(spark, 2_000)
    training_ids = get_training_ids(reviews_df)
    assert (
        get_training_ids(reviews_df.repartition(3).sortWithinPartitions("sentiment"))
        == training_ids
    )
    assert len(get_training_ids(reviews_df, seed=43) & training_ids) == pytest.approx(
        0.8 * len(training_ids), rel=0.05
    )
    assert sum(int(review_id) < 1_000 for review_id in training_ids) == pytest.approx(
        800, rel=0.05
    )


def test_single_review_is_held_out(spark):
    assert get_training_ids(make_labelled_df(spark, 1)) == set()


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["'same' AS review_id", "sentiment"], "values repeat"),
        (["review_id", "string(NULL) AS sentiment"], "needs a"),
    ],
)
def test_split_rejects_duplicate_keys_and_null_labels(spark, columns, message):
    with pytest.raises(InputError, match=message):
        splitting.stratified_split(make_labelled_df(spark, 5_000).selectExpr(*columns))
