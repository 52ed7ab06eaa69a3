"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

import itertools
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand

from starsift.errors import ConcurrentWriteError, InputError
from starsift.llm import parcels, substring_dedup, suffix_arrays, suffix_dedup
from starsift.llm.substring_dedup import DifferenceCover
from starsift.llm.suffix_dedup import SuffixIndex
from tests.llm import corpora


def brute_force_remove_repeats(sequences: dict, window: int) -> dict:
    """Remove previously seen windows and return each document's removed spans and remaining symbols."""
    seen, result = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        mask = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                mask[start : start + window] = [True] * window
            seen.add(symbols[start : start + window])
        groups = [
            list(run)
            for removed, run in itertools.groupby(range(len(mask)), mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in groups]
        result[doc_id] = spans, [
            symbol for symbol, removed in zip(symbols, mask) if not removed
        ]
    return result


def expected_byte_results(texts: dict, window: int = 100) -> dict:
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(data[doc_id]),
            "removed": spans,
            "kept": bytes(remaining),
        }
        for doc_id, (spans, remaining) in brute_force_remove_repeats(
            data, window
        ).items()
    }


def expected_word_results(texts: dict, window: int = 20) -> dict:
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_words": len(words[doc_id]),
            "removed": spans,
            "kept": b" ".join(remaining).decode(),
        }
        for doc_id, (spans, remaining) in brute_force_remove_repeats(
            words, window
        ).items()
    }


def generate_texts_with_common_line(count: int, line_words: int) -> dict[int, str]:
    rng = random.Random(5)
    line = corpora.generate_text(rng, line_words)
    return {
        n: f"{corpora.generate_text(rng, rng.randint(12, 30))} {line} {corpora.generate_text(rng, 15)}"
        for n in range(count)
    }


@pytest.mark.parametrize(
    "seed, window, batches", [(1, 100, 4), (2, 17, 1), (3, 255, 2)]
)
def test_byte_dedup_matches_brute_force(spark, seed, window, batches):
    texts = corpora.generate_overlapping_texts(seed)
    result_df = suffix_dedup.remove_repeated_bytes(
        corpora.make_documents_df(spark, texts), window, batches
    )
    assert corpora.index_by_doc_id(result_df) == expected_byte_results(texts, window)


def test_match_requires_full_window_within_one_document(spark):
    text = random.Random(1).randbytes(200).hex()
    texts = {
        1: text[:150],
        2: text[150:],
        3: text[:99],
        4: text[:100],
        5: text[100:200],
    }
    results = corpora.index_by_doc_id(
        suffix_dedup.remove_repeated_bytes(
            corpora.make_documents_df(spark, texts, 1), batches=2
        )
    )
    assert {
        doc_id: row["removed"] for doc_id, row in results.items() if row["removed"]
    } == {4: [{"start": 0, "end": 100}]}


def test_index_levels_merge_like_binary_counter_and_persist_across_instances(
    spark, tmp_path
):
    rng = random.Random(4)
    passage = rng.randbytes(70).hex()
    texts = {
        doc_id: rng.randbytes(100).hex() + passage + rng.randbytes(100).hex()
        for doc_id in range(10)
    }
    texts |= {8: texts[1], 9: texts[6]}
    docs_df = corpora.make_documents_df(spark, texts)
    stale_index = SuffixIndex.create(str(tmp_path), docs_df, 10_000)
    all_spans_df, level_sizes = None, []
    for first_id in range(0, 10, 2):
        index = SuffixIndex(spark, str(tmp_path))
        spans_df = index.add(docs_df.filter(f"doc_id IN ({first_id}, {first_id + 1})"))
        all_spans_df = (
            spans_df if all_spans_df is None else all_spans_df.union(spans_df)
        )
        level_sizes.append([size // 1080 for size in index.levels.values()])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert corpora.index_by_doc_id(
        suffix_dedup.remove_byte_spans(docs_df, all_spans_df)
    ) == expected_byte_results(texts)
    with pytest.raises(ConcurrentWriteError):
        stale_index.add(docs_df)


def _sample_entries(texts: dict, hot_hashes=()) -> parcels.Records:
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    return parcels.concat(
        list(
            suffix_arrays.MinimizerSampler(100, np.array(hot_hashes, np.int64)).entries(
                [batch]
            )
        )
    )


def test_merged_suffix_array_is_sorted():
    rng = random.Random(6)
    texts = {doc_id: corpora.generate_text(rng, 400) for doc_id in range(6)}
    partial_arrays = [
        suffix_arrays.build_suffix_array(
            _sample_entries({n: texts[n] for n in doc_ids}), 100
        )
        for doc_ids in ([0, 1, 2], [3, 4, 5])
    ]
    merged = suffix_arrays.merge(*partial_arrays, 100)
    suffixes = [
        texts[doc_id].encode()[offset:]
        for doc_id, offset in zip(merged["doc_id"], merged["offset"])
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(
        map(parcels.size, partial_arrays)
    )


def test_avoiding_hot_anchors_reduces_skew(spark):
    texts = generate_texts_with_common_line(9000, 8)
    hot_hashes = suffix_dedup._find_hot_anchor_hashes(
        corpora.make_documents_df(spark, texts)
    )
    baseline_max, balanced_max = (
        np.unique(_sample_entries(texts, hashes)["hash"], return_counts=True)[1].max()
        for hashes in ((), hot_hashes)
    )
    assert baseline_max > 4000 > 3 * balanced_max


@pytest.mark.parametrize(
    "seed, cover",
    [
        (1, DifferenceCover()),
        (2, DifferenceCover(20, 7, (0, 1, 3))),
        (3, DifferenceCover(3, 3, (0, 1))),
    ],
)
def test_word_dedup_matches_brute_force(spark, seed, cover):
    texts = corpora.generate_overlapping_texts(seed)
    result_df = substring_dedup.remove_repeated_words(
        corpora.make_documents_df(spark, texts), cover
    )
    assert corpora.index_by_doc_id(result_df) == expected_word_results(
        texts, cover.window
    )


def test_detects_shared_window_at_every_alignment_pair(spark):
    rng, texts = random.Random(7), {}
    for shifts in itertools.product(range(13), repeat=2):
        passage = corpora.words(rng, 20)
        for shift in shifts:
            texts[len(texts)] = " ".join([f"x{len(texts)}"] * shift + passage)
    results = corpora.index_by_doc_id(
        substring_dedup.remove_repeated_words(corpora.make_documents_df(spark, texts))
    )
    assert results == expected_word_results(texts)
    assert all(
        bool(row["removed"]) == bool(doc_id % 2) for doc_id, row in results.items()
    )


@pytest.mark.parametrize("hot_from, listed", [(2, 10**6), (5, 40)])
def test_redistributing_hot_anchors_preserves_results(
    spark, monkeypatch, hot_from, listed
):
    monkeypatch.setattr(substring_dedup, "HOT_OCCURRENCES", hot_from)
    monkeypatch.setattr(substring_dedup, "_MAX_HOT_ANCHORS", listed)
    texts = generate_texts_with_common_line(
        300, 19
    ) | corpora.generate_overlapping_texts(8)
    assert corpora.index_by_doc_id(
        substring_dedup.remove_repeated_words(corpora.make_documents_df(spark, texts))
    ) == expected_word_results(texts)


def test_multi_stage_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    texts = corpora.generate_overlapping_texts(9)
    docs_df = corpora.make_documents_df(spark, texts)
    assert corpora.index_by_doc_id(
        substring_dedup.remove_repeated_words(docs_df)
    ) == expected_word_results(texts)
    assert corpora.index_by_doc_id(
        suffix_dedup.remove_repeated_bytes(docs_df, batches=2)
    ) == expected_byte_results(texts)


def test_retried_task_output_is_independent_of_row_order(spark):
    docs_df = corpora.make_documents_df(
        spark, corpora.generate_overlapping_texts(10), 1
    ).fillna("")
    emit_anchors = partial(substring_dedup._emit_anchors, DifferenceCover(), 8)
    first, second = (
        parcels.map_and_route(
            emit_anchors, docs_df.sortWithinPartitions(rand(seed)), 8
        ).collect()
        for seed in (1, 2)
    )
    assert first == second


def test_rejects_incomplete_difference_cover():
    with pytest.raises(InputError, match="no difference cover"):
        DifferenceCover(20, 13, (0, 1, 2, 3))


def test_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = corpora.read_texts(sample_dir)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert corpora.index_by_doc_id(
        suffix_dedup.remove_repeated_bytes(docs_df)
    ) == expected_byte_results(texts)
    assert corpora.index_by_doc_id(
        substring_dedup.remove_repeated_words(docs_df)
    ) == expected_word_results(texts)
