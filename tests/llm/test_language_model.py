"""Test the Pitman-Yor model's sampler against exhaustive enumeration, and its scores against token counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import language_model, parcels, queries, seating, word_pairs
from starsift.llm.language_model import PitmanYorModel, SamplingConfig
from tests.llm import corpora

FAST_SAMPLING = SamplingConfig(burn_in=0, samples=2)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def enumerate_seatings(customers: int) -> list[list[int]]:
    """Return the table sizes for every Chinese restaurant process seating of distinguishable customers."""
    if not customers:
        return [[]]
    seatings = [
        [size + (table == chosen_table) for table, size in enumerate([*sizes, 0])]
        for sizes in enumerate_seatings(customers - 1)
        for chosen_table in range(len(sizes) + 1)
    ]
    return [[size for size in sizes if size] for sizes in seatings]


def test_sampled_table_counts_match_enumerated_distribution():
    discount, rate, weights = 0.8, 0.7, np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            rate * math.prod(n - discount for n in range(1, size)) for size in sizes
        )
    samples = seating.draw_table_counts(
        np.full(100_000, 6), rate, discount, np.random.default_rng(1)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@pytest.mark.parametrize("customers", [129, 900])
@pytest.mark.parametrize("rate", [1e-9, 0.3, 5, 80, 5_000, 1e9])
def test_samples_for_large_customer_counts_match_exact_mean_and_std(customers, rate):
    counts = np.arange(customers + 1)
    log_weights = seating.log_stirling(customers, 0.85)[customers] + counts * math.log(
        rate
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    samples = seating.draw_table_counts(
        np.full(8_000, customers), rate, 0.85, np.random.default_rng(2)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (counts - mean) ** 2), rel=0.1, abs=0.05
    )


def test_score_matches_closed_form_when_seating_is_unique(spark):
    model = PitmanYorModel.train(
        corpora.make_documents_df(spark, {1: "a B"}),
        SamplingConfig(0.5, 1.0, 0.25, 2.0, 0, 1),
    )
    scores = corpora.index_by_doc_id(
        model.score(corpora.make_documents_df(spark, {1: "A b", 2: "a c"}))
    )
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    unigram_prob = 0.75 / (2 + 3) + oov_prob
    bigram_prob = (0.5 + 1.5 * unigram_prob) / 2
    assert scores[1]["perplexity"] == pytest.approx(1 / bigram_prob)
    assert scores[2]["log10_probability"] == pytest.approx(
        math.log10(bigram_prob * (1.5 / 2 * oov_prob) * unigram_prob)
    )
    assert (scores[2]["n_tokens"], scores[2]["n_known"], model.tokens) == (3, 2, 3)


def test_probabilities_sum_to_one_with_replicated_cells_and_relays(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_COPY", 300)
    monkeypatch.setattr(word_pairs, "RANKED_WORDS", 1)
    monkeypatch.setattr(parcels, "FAN_OUT", 16)
    rng = random.Random(3)
    train_texts = {
        i: rng.choices(["", "a", "b", "a b", "a a"], [20, 9, 4, 2, 1])[0]
        for i in range(3_000)
    }
    texts = prefixes = [""]
    for _ in range(7):
        prefixes = [
            f"{text} {word}" for text in prefixes for word in ("a", "b", "unknown")
        ]
        texts = texts + prefixes
    model = PitmanYorModel.train(
        corpora.make_documents_df(spark, train_texts), FAST_SAMPLING
    )
    scores = corpora.index_by_doc_id(
        model.score(corpora.make_documents_df(spark, dict(enumerate(texts, -5))))
    )
    assert sum(
        10 ** row["log10_probability"] for row in scores.values()
    ) == pytest.approx(1, abs=1e-6)


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = PitmanYorModel.train(
        corpora.make_documents_df(spark, {}), SamplingConfig(burn_in=0, samples=1)
    )
    assert model.score(
        corpora.make_documents_df(spark, {4: "any words"})
    ).collect() == [(4, 3, 0, 0.0, 0.0, 1.0)]


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    tokens_by_id = {
        doc_id: tokens(text) for doc_id, text in corpora.read_texts(sample_dir).items()
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    scores = corpora.index_by_doc_id(queries.language_model_scores(spark, sample_dir))
    assert scores.keys() == tokens_by_id.keys()
    for doc_id, doc_tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        expected = [
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        ]
        assert list(scores[doc_id].values())[:6] == [
            *expected,
            pytest.approx(base_score, rel=1e-11),
        ]
    assert sum(
        scores[doc_id]["score"] > scores[doc_id]["base_score"] for doc_id in held_out
    ) > 0.8 * len(held_out)
