"""Test that the mixing schedule is fair and that its chunks add up to complete blocks and documents."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.errors import InputError
from starsift.llm import mixing, pfair


def documents(spark, counts: dict):
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [None, "", "é" * 700, *["x" * rng.randrange(90) for _ in sources]]
    return spark.createDataFrame(
        zip(range(len(sources)), texts, sources),
        "doc_id long, text string, source string",
    )


def compute_max_lag(schedule: list, shares: dict) -> Fraction:
    allocated, max_lag = Counter(), 0
    for slots, source in enumerate(schedule, 1):
        allocated[source] += 1
        max_lag = max(
            max_lag,
            *[
                abs(allocated[key] - Fraction(slots * n, sum(shares.values())))
                for key, n in shares.items()
            ],
        )
    return max_lag


def reference_edf_schedule(shares: list[int], num_slots: int) -> list[int]:
    """Compute the earliest-deadline-first (EDF) schedule directly from its definition."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    allocated = Counter()
    schedule = []
    for slot in range(num_slots):
        released = [
            source
            for source, weight in enumerate(weights)
            if math.floor(allocated[source] / weight) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: math.ceil((allocated[source] + 1) / weights[source]),
            )
        )
        allocated[schedule[-1]] += 1
    return schedule


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 7, 40]), min_size=1, max_size=9))
def test_source_lag_stays_below_one_block(shares):
    blocks = pfair.SourceWeights(shares).earliest_deadline_first(
        range(sum(shares)), [0] * len(shares)
    )
    assert (
        compute_max_lag([block.owner for block in blocks], dict(enumerate(shares))) < 1
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(1, 12) | st.integers(1, 400), min_size=1, max_size=9),
    st.integers(0, 150),
)
def test_schedule_resumes_from_any_slot(shares, start):
    weights = pfair.SourceWeights(shares)
    blocks = weights.earliest_deadline_first(
        range(start, 200), [slack for _, slack in weights.rooms(range(start))]
    )
    assert [block.owner for block in blocks] == reference_edf_schedule(shares, 200)[
        start:
    ]


@pytest.mark.parametrize(
    "shares", [[1], [1, 1, 2, 3, 5, 97, 211, 211], [3**50, 2**80, 10**22, 1]]
)
def test_segmented_schedule_matches_sequential_schedule(spark, monkeypatch, shares):
    monkeypatch.setattr(pfair, "SEGMENT_SLOTS", 11)
    monkeypatch.setattr(pfair, "SLOTS_PER_SOURCE", 1)
    rows = sorted(
        pfair.build_schedule(spark, pfair.SourceWeights(shares), 1_200).collect()
    )
    assert [(row.slot, row.owner) for row in rows] == list(
        enumerate(reference_edf_schedule(shares, 1_200))
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_lag_stays_bounded_for_irrational_weights_after_ten_billion_slots():
    weights = pfair.SourceWeights(
        mixing.to_integer_weights({"a": 2**0.5, "b": 1, "c": math.pi / 1_000}).values()
    )
    start = 10**10
    slacks = [slack for _, slack in weights.rooms(range(start - 1_000, start))]
    slots = range(start, start + 3_000)
    for slot, block in zip(slots, weights.earliest_deadline_first(slots, slacks)):
        weight = Fraction(weights.shares[block.owner], weights.total)
        assert (
            abs(block.number - weight * slot) < 1
            and abs(block.number + 1 - weight * (slot + 1)) < 1
        )


def test_weights_convert_to_exact_integer_ratios():
    assert mixing.to_integer_weights({"a": 0.5, "b": 0.3, None: 0.2, "c": 0}) == {
        "a": 5,
        "b": 3,
        None: 2,
    }
    assert mixing.to_integer_weights({"a": 1e-12, "b": 1}) == {"a": 1, "b": 10**12}
    with pytest.raises(InputError):
        mixing.to_integer_weights({"a": -1})


@pytest.mark.parametrize("epochs_per_task", [2, mixing.EPOCHS_PER_TASK])
def test_mix_is_fair_and_fills_every_block(
    spark, set_conf, monkeypatch, epochs_per_task
):
    monkeypatch.setattr(mixing, "EPOCHS_PER_TASK", epochs_per_task)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = documents(spark, {"web": 400, "books": 12, None: 40, "unwanted": 5})
    shares = {"web": 5, "books": 3, None: 2}
    mixed_df = mixing.mix_sources(
        mixing.Streams.of(docs_df, block_chars=100), shares | {"absent": 9}, 73
    )
    chunks = mixed_df.orderBy("position").collect()

    assert [chunk.position for chunk in chunks] + [7300] == [0] + [
        chunk.position + chunk.length for chunk in chunks
    ]
    assert all(
        chunk.release <= chunk.slot == chunk.position // 100 < chunk.deadline
        for chunk in chunks
    )
    schedule = [
        source
        for _, source in dict.fromkeys((chunk.slot, chunk.source) for chunk in chunks)
    ]
    assert len(schedule) == 73 and compute_max_lag(schedule, shares) < 1

    sizes = {row.doc_id: len(row.text or "") + 1 for row in docs_df.collect()}
    chars_read = defaultdict(Counter)
    for chunk in chunks:
        assert chunk.start == chars_read[chunk.source][chunk.epoch, chunk.doc_id]
        chars_read[chunk.source][chunk.epoch, chunk.doc_id] += chunk.length
    for lengths in chars_read.values():
        assert all(
            length == sizes[doc_id]
            for (_, doc_id), length in list(lengths.items())[:-1]
        )
    assert max(chars_read["books"])[0] > 1 and max(chars_read["web"])[0] == 0


def test_quotas_preserve_small_sources_and_downsample_dominant_source():
    streams = mixing.Streams(
        None, {"tiny": 1, "usual": 1_000, "hot": 100_000}, block_chars=10
    )
    assert streams.tempered_quotas() == {"tiny": 1, "usual": 100, "hot": 1_000}


def test_weights_stay_proportional_to_quotas_for_large_corpus():
    quotas = mixing.Streams(
        None, {"tiny": 1, "usual": 10**12, "hot": 10**14}, block_chars=8192
    ).tempered_quotas()
    shares = mixing.to_integer_weights(quotas)
    assert (
        len({Fraction(quota, shares[source]) for source, quota in quotas.items()}) == 1
    )
