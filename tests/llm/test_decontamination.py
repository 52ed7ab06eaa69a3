"""Test benchmark overlap detection against a brute-force comparison of all window pairs."""

import itertools
import random
import re

import pytest

from starsift.errors import InputError
from starsift.llm import decontamination
from starsift.llm.decontamination import OverlapConfig
from tests.llm import corpora


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[list[int], int]:
    words = re.findall(r"\w+", (text or "").lower())
    matches = {}
    for item_id, item in sorted(items, reverse=True):
        item = re.findall(r"\w+", item.lower())
        size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for start, item_start in itertools.product(
            range(len(words) - size + 1), range(len(item) - size + 1)
        ):
            if (
                size >= 8
                and sum(
                    map(
                        str.__ne__,
                        words[start : start + size],
                        item[item_start : item_start + size],
                    )
                )
                <= max_mismatches
            ):
                matches.setdefault((start, start + size), set()).add(item_id)
    return sorted(set().union(*matches.values())), len(
        {pos for window in matches for pos in range(*window)}
    )


@pytest.mark.parametrize("settings", [{}, {"FILTER_CELLS": 1, "BROADCAST_BYTES": 0}])
def test_overlaps_match_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(1)
    items = [
        (item_id, corpora.generate_text(rng, length))
        for item_id, length in enumerate([7, 8, 12, 13, 14, 25, 40])
    ]
    items += [(9, items[-1][1]), items[3]]
    texts = {-1: None, -2: ""}
    for doc_id in range(150):
        leaked_words = corpora.replace_random_words(
            rng, rng.choice(items)[1], rng.randrange(5)
        ).split()[rng.choice([0, 0, 1]) :]
        texts[doc_id] = " ".join(
            corpora.words(rng, rng.randrange(4))
            + leaked_words
            + corpora.words(rng, rng.randrange(4))
        )
    actual = corpora.index_by_doc_id(
        decontamination.find_contamination(
            corpora.make_documents_df(spark, texts), benchmark(spark, items)
        )
    )
    assert {
        doc_id: (row["item_ids"], row["n_overlapping"])
        for doc_id, row in actual.items()
    } == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in texts.items()
    }
    assert 40 < sum(row["contaminated"] for row in actual.values()) < 120


@pytest.mark.parametrize("broadcast", [True, False])
def test_reports_all_items_with_identical_windows(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "fits_broadcast", lambda df: broadcast)
    words = [f"word{i}" for i in range(60)]
    passage = " ".join(words)
    question = " ".join(words[20:33])
    benchmark_df = benchmark(
        spark,
        [(1, passage), (2, question), (3, passage), (3, passage), (None, passage)],
    )
    docs_df = corpora.make_documents_df(
        spark, {1: question, 2: " ".join(words[:13]), 3: passage}
    )
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert sorted(result_df.collect()) == [
        (1, True, [1, 2, 3], 13),
        (2, True, [1, 3], 13),
        (3, True, [1, 2, 3], 60),
    ]
    windows_df = decontamination.find_overlapping_windows(docs_df, benchmark_df).filter(
        "doc_id = 1"
    )
    assert sorted(windows_df.collect()) == [
        (1, 0, 13, item_id) for item_id in (1, 2, 3)
    ]


def test_matches_any_two_substitutions_but_never_three(spark):
    item = [f"word{i}" for i in range(13)]
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = {
        doc_id: "“"
        + ", ".join(
            "other" if i in positions else word.upper() for i, word in enumerate(item)
        )
        + "”"
        for doc_id, positions in enumerate(substitutions)
    }
    benchmark_df = benchmark(spark, [(None, " ".join(item)), (1, None), (2, "")])
    actual = corpora.index_by_doc_id(
        decontamination.find_contamination(
            corpora.make_documents_df(spark, texts), benchmark_df
        )
    )
    assert [actual[doc_id]["contaminated"] for doc_id in texts] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = decontamination.find_contamination(
        corpora.make_documents_df(spark, {1: "a " * 30}), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, False, [], 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(InputError, match="would miss"):
        OverlapConfig(masks=("1111111",))
