"""Tests for the abuse grammar and the learned toxicity lexicon. All abusive sentences are synthetic."""

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from starsift.llm import abuse_grammar, queries, toxicity
from starsift.llm.toxicity import ToxicityModel
from starsift.llm.transducers import Arc, Transducer
from tests.llm import corpora

TOXIC_TEXTS = [
    "What an idiot.",
    "You are an idiot!",
    "You total idiot",
    "No, you idiot",
    "That is not it. You are a moron",
    "You are not not an idiot",
    "I'll kill you",
    'He said "hello" you jerk',
    "Du bist ein Vollidiot",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid",
    "He called me an idiot",
    "The word “idiot” is old",
    "I will kill the process",
    "I will kill the process. You can wait",
    "I will never hurt you",
    "She said I will kill you",
    "Du bist kein Idiot",
    "",
    None,
]


def enumerate_accepting_paths(
    transducer: Transducer, symbols
) -> list[tuple[tuple, float]]:
    paths = [((), 1.0, 0)]
    for symbol in symbols:
        paths = [
            ((*outputs, arc.output), weight * arc.weight, arc.target)
            for outputs, weight, state in paths
            for arc in transducer.arcs[state][symbol]
        ]
    return [
        (outputs, weight)
        for outputs, weight, state in paths
        if state in transducer.finals
    ]


def test_composition_matches_applying_transducers_sequentially():
    rng = random.Random(1)

    def generate_arcs(state, symbol):
        return [
            Arc(rng.choice("ab"), rng.choice([0.5, 1.0, 4.0]), rng.randrange(3))
            for _ in range(2)
        ]

    first, second = (
        Transducer.from_rule("ab", 0, generate_arcs, lambda state: state != 1)
        for _ in range(2)
    )
    for symbols in itertools.product("ab", repeat=3):
        expected = [
            (out, a * b)
            for intermediate, a in enumerate_accepting_paths(first, symbols)
            for out, b in enumerate_accepting_paths(second, intermediate)
        ]
        assert sorted(
            enumerate_accepting_paths(first.compose(second), symbols)
        ) == sorted(expected)


def test_grammar_selects_maximum_weight_path():
    rng = random.Random(2)
    transducer = abuse_grammar.compile_grammar()
    for _ in range(2_000):
        symbols = rng.choices(abuse_grammar.ALPHABET, k=rng.randrange(9))
        best_weight = math.prod(arc.weight for arc in transducer.best_path(symbols))
        assert best_weight == pytest.approx(
            max(weight for _, weight in enumerate_accepting_paths(transducer, symbols))
        )


def test_scores_depend_on_clause_context(spark):
    sentences = TOXIC_TEXTS + NON_TOXIC_TEXTS
    results = corpora.index_by_doc_id(
        ToxicityModel().score(
            corpora.make_documents_df(spark, dict(enumerate(sentences)), 1)
        )
    )
    assert [
        text for doc_id, text in enumerate(sentences) if results[doc_id]["score"] >= 0.5
    ] == TOXIC_TEXTS
    assert [results[doc_id]["evidence"] for doc_id in range(3)] == [1.0, 2.0, 3.0]
    matches = results[4]["matches"] + results[6]["matches"]
    assert [
        (match["clause"], match["pattern"], match["word"]) for match in matches
    ] == [
        (1, "abuse", "moron"),
        (0, "threat", "kill"),
    ]


def test_learns_insults_but_not_cooccurring_neutral_words(spark):
    rng = random.Random(3)
    insults = [f"grubb{suffix}" for suffix in ("er", "ix", "ok", "um")]
    texts = {doc_id: f"{corpora.generate_text(rng, 40)} " for doc_id in range(300)}
    for doc_id in range(60):
        texts[doc_id] += " ".join(rng.choices(insults, k=2)) + (
            " bystander" if doc_id < 15 else ""
        )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (70, 5),
    ]
    model = ToxicityModel.train(
        corpora.make_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    unseen_texts = {1: "you grubbest", 2: "you bystander", 3: "not a grubber"}
    results = corpora.index_by_doc_id(
        model.score(corpora.make_documents_df(spark, unseen_texts))
    )
    assert [results[doc_id]["score"] >= 0.5 for doc_id in unseen_texts] == [
        True,
        False,
        False,
    ]


def make_near_duplicate_examples(spark, num_copies: int, page_words: int):
    """Build a synthetic training set and return its documents, labels and neutral words.

    The set contains near-duplicates of a long toxic page, 40 short texts with the page's insult,
    40 with a different insult, and 300 non-toxic texts.
    """
    rng = random.Random(4)
    neutral_words = ["".join(rng.choices("bcfhjwxy", k=9)) for _ in range(page_words)]
    texts = [
        f"{corpora.replace_random_words(rng, ' '.join(neutral_words * 2), 3)}. You snarfle"
        for _ in range(num_copies)
    ]
    texts += [
        f"{corpora.generate_text(rng, 40)} {insult}"
        for insult in ("grubber", "snarfle")
        for _ in range(40)
    ]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(len(texts) + 300)]
    texts += [corpora.generate_text(rng, 40) for _ in range(300)]
    docs_df = corpora.make_documents_df(spark, dict(enumerate(texts)))
    return (
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        neutral_words,
    )


def test_learns_insults_despite_near_duplicates_of_long_toxic_page(spark):
    docs_df, labels_df, neutral_words = make_near_duplicate_examples(spark, 300, 1_000)
    model = ToxicityModel.train(docs_df, labels_df)
    unseen_texts = {
        1: "you grubber",
        2: "you snarfle",
        3: "you " + " ".join(neutral_words[:50]),
    }
    results = corpora.index_by_doc_id(
        model.score(corpora.make_documents_df(spark, unseen_texts))
    )
    assert [results[doc_id]["score"] >= 0.5 for doc_id in unseen_texts] == [
        True,
        True,
        False,
    ]
    assert model.rates.keys().isdisjoint(neutral_words)


def test_distributed_training_matches_local_training(spark, monkeypatch, set_conf):
    # Both implementations agree at every EM iteration, so a few iterations are enough.
    monkeypatch.setattr(toxicity, "_EM_STEPS", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    docs_df, labels_df, _ = make_near_duplicate_examples(spark, 5, 10)
    local_model = ToxicityModel.train(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "LOCAL_ENTRIES", 0)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    distributed_model = ToxicityModel.train(docs_df, labels_df)
    assert "grubber" in distributed_model.rates
    assert distributed_model.rates == pytest.approx(
        local_model.rates
    ) and distributed_model.curve == pytest.approx(local_model.curve)


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    results = corpora.index_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if results[row["doc_id"]]["held_out"]]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        correct = [
            results[row["doc_id"]]["predicted"] == label
            for row in labels
            if row["toxic"] == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
