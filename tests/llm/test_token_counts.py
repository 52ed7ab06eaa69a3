"""Tests for token counts against a reference Viterbi segmentation of the full text."""

import random

import pyarrow as pa
import pytest
import sentencepiece

from starsift.llm import queries, token_counts
from starsift.llm.token_counts import SCORE_UNIT, Vocabulary
from starsift.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpora


def viterbi(data: bytes, pieces: dict[bytes, int]) -> tuple[int, float]:
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(end - 50, 0), end) if data[start:end] in pieces
        ]
        best.append(
            max(
                (best[start][0] + pieces[data[start:end]], best[start][1] - 1)
                for start in starts
            )
        )
    return -best[-1][1], best[-1][0] * SCORE_UNIT


def test_shared_prefixes_are_scored_once():
    vocabulary = Vocabulary.of(
        {b"a": -3, b"b": -3, b"c": -3, b"ab": -4, b"bc": -1, b"cc": -6}
    )
    counts, scores, node_count = token_counts.segment(
        pa.array([b"ab", b"abc", b"abcd", b"cc"]), vocabulary
    )
    assert counts.tolist() == [1, 2, 3, 1]
    assert scores.tolist() == [-4, -4, -20, -6]
    assert node_count == len({"a", "ab", "abc", "abcd", "c", "cc"})


@corpora.needs_tokenizers
def test_counts_match_full_text_viterbi(spark):
    piece_scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    rng = random.Random(3)
    texts = corpora.generate_overlapping_texts(1, 10) | {
        10_000 + n: "".join(rng.choices([*"the ing.\n▁é語😀\U0001f9ff", "  "], k=40))
        for n in range(60)
    }
    pieces = Vocabulary.with_fallback(piece_scores)
    results = corpora.index_by_doc_id(
        token_counts.count_tokens(corpora.make_documents_df(spark, texts), piece_scores)
    )
    assert {
        doc_id: (row["n_tokens"], row["log_probability"])
        for doc_id, row in results.items()
    } == {
        doc_id: viterbi(f" {text}".replace("▁", " ").encode() if text else b"", pieces)
        for doc_id, text in texts.items()
    }


@corpora.needs_tokenizers
def test_counts_approximate_sentencepiece(spark, sample_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    results = corpora.index_by_doc_id(queries.document_token_counts(spark, sample_dir))
    texts = dict(list(corpora.read_texts(sample_dir).items())[:100])
    total_tokens = sum(results[doc_id]["n_tokens"] for doc_id in texts)
    assert total_tokens == pytest.approx(
        sum(map(len, model.encode(list(texts.values()), num_threads=1))), rel=0.06
    )
