"""Count tokens under a unigram vocabulary using Viterbi segmentation over a trie of pre-tokens.

The best segmentation of a string depends only on the forward scores of its prefixes. Each task therefore builds a trie
of its distinct pre-tokens and scores each node once for all pre-tokens sharing that prefix. A terminal node stores its
pre-token's token count, and a document's count is the sum over its pre-token occurrences. The trie is built
breadth-first, with all nodes of a level in one array. No shuffle is required.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.llm import corpus
from starsift.llm.arrays import changes, lengths_to_offsets, concat_ranges
from starsift.llm.words import (
    chunk_by_size,
    split_at_offsets,
    get_bytes_and_offsets,
    slice_batches,
)
from starsift.schema import to_ddl

_COUNT_COLUMN_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "log_probability": "double",
    "n_pre_tokens": "long",
}
_SPACE_MARK = "▁"
_TRIE_BYTES = 8 << 20

# Beyond typical word length, a scalar loop is faster than vectorized code once at most this many branches remain.
_USUAL_DEPTH = 64
_LONE_BRANCHES = 16

# Scores are quantized to integer multiples of this unit so that equally good segmentations tie exactly.
SCORE_UNIT = 2.0**-16

# Byte fallback: a byte not covered by any piece becomes its own token, scored this much below the lowest piece score.
_FALLBACK_PENALTY = 10.0


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read each piece's log probability from a SentencePiece model, replacing the whitespace marker with a space.

    BPE models store negative ranks instead, which are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.all(scores == np.round(scores)):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return {
        piece.replace(_SPACE_MARK, " ").encode(): score
        for piece, score in zip(model.id_to_piece(ids), scores)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level automaton whose states are the prefixes of vocabulary pieces. State 0 is the empty prefix.

    The next state is ``targets[bases[state] + byte]``, valid only if its entry in ``parents`` equals ``state``.
    """

    bases: np.ndarray
    targets: np.ndarray
    parents: np.ndarray
    scores: np.ndarray
    joinable: np.ndarray

    @staticmethod
    def with_fallback(piece_scores: Mapping[bytes, float]) -> dict[bytes, float]:
        """Add single-byte fallback pieces and quantize all scores to integer units of ``SCORE_UNIT``."""
        fallback_score = min(piece_scores.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)} | dict(
            piece_scores
        )
        return {piece: round(score / SCORE_UNIT) for piece, score in pieces.items()}

    @classmethod
    def of(cls, piece_scores: Mapping[bytes, float]) -> "Vocabulary":
        pieces = cls.with_fallback(piece_scores)
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array(
            [-1] + [states[prefix[:-1]] for prefix in prefixes[1:]], np.int32
        )
        last_bytes = np.array([0] + [prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(states), 256)
        max_byte = np.full(len(states), -1)
        np.minimum.at(min_byte, parents[1:], last_bytes[1:])
        np.maximum.at(max_byte, parents[1:], last_bytes[1:])
        row_offsets = lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0)) + 256
        bases = (row_offsets[:-1] - min_byte).astype(np.int32)
        targets = np.zeros(row_offsets[-1] + 256, np.int32)
        targets[bases[parents[1:]] + last_bytes[1:]] = np.arange(1, len(states))

        joinable = np.zeros(1 << 16, bool)
        joinable[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True
        return cls(
            bases,
            targets,
            parents,
            np.array([pieces.get(prefix, -np.inf) for prefix in prefixes]),
            joinable,
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts between byte pairs that occur in no piece, and return the pre-tokens and their count per text.

        No token can cross such a boundary, so segmenting the pre-tokens is equivalent to segmenting the full text.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return split_at_offsets(data, bounds), np.diff(np.searchsorted(bounds, offsets))


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth. Node i owns the partial matches from ``first[i]`` to ``first[i + 1]``.

    A partial match is a suffix of the node's string that is a prefix of some piece. It stores its vocabulary state and
    the forward score and token count at its start position. A node's last partial match is the empty suffix, so it
    holds the node's own score and token count.
    """

    first: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray

    def children(
        self, parents: np.ndarray, next_bytes: np.ndarray, vocabulary: Vocabulary
    ) -> "_Level":
        """Build the next level by extending each parent node with the corresponding byte."""
        n_matches = np.diff(self.first)[parents]
        sources = concat_ranges(self.first[parents], n_matches)
        nodes = np.repeat(np.arange(len(parents)), n_matches)
        prev_states = self.states[sources]
        states = vocabulary.targets[vocabulary.bases[prev_states] + next_bytes[nodes]]
        valid_indices = np.flatnonzero(vocabulary.parents[states] == prev_states)
        nodes, states, sources = (
            nodes[valid_indices],
            states[valid_indices],
            sources[valid_indices],
        )
        scores = self.scores[sources]
        token_counts = self.tokens[sources]

        # Every byte is a piece, so each node has at least one partial match and at least one complete match.
        starts = np.flatnonzero(changes(nodes))
        candidate_scores = scores + vocabulary.scores[states]
        best_scores = np.maximum.reduceat(candidate_scores, starts)
        min_counts = np.minimum.reduceat(
            np.where(
                candidate_scores == best_scores[nodes],
                token_counts + 1,
                np.iinfo(np.int64).max,
            ),
            starts,
        )
        ends = np.append(starts[1:], len(nodes))
        columns = [
            np.insert(values, ends, node_values)
            for values, node_values in (
                (states, 0),
                (scores, best_scores),
                (token_counts, min_counts),
            )
        ]
        return _Level(
            np.append(starts, len(nodes)) + np.arange(len(starts) + 1), *columns
        )

    def follow(
        self, node: int, suffix: bytes, vocabulary: Vocabulary
    ) -> tuple[int, float]:
        """Return the token count and score after extending ``node`` by ``suffix``. Scalar version of ``children``."""
        bases, targets, parents = map(
            memoryview, (vocabulary.bases, vocabulary.targets, vocabulary.parents)
        )
        node_slice = slice(*self.first[node : node + 2])
        piece_scores = memoryview(vocabulary.scores)
        matches = list(
            zip(
                self.states[node_slice].tolist(),
                self.scores[node_slice].tolist(),
                self.tokens[node_slice].tolist(),
            )
        )
        for byte in suffix:
            matches = [
                (next_state, *totals)
                for state, *totals in matches
                if parents[next_state := targets[bases[state] + byte]] == state
            ]
            loss, n_tokens = min(
                (-score - piece_scores[state], n_tokens + 1)
                for state, score, n_tokens in matches
            )
            matches.append((0, -loss, n_tokens))
        return matches[-1][2], matches[-1][1]


def segment(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the token count and score of each non-empty string's best segmentation, and the number of nodes visited.

    Ties are broken in favour of the segmentation with the fewest tokens.
    """
    data, offsets = get_bytes_and_offsets(pre_tokens)
    token_counts = np.zeros(len(pre_tokens), np.int64)
    scores = np.zeros(len(pre_tokens))
    level = _Level(
        np.array([0, 1]), np.zeros(1, np.int32), np.zeros(1), np.zeros(1, np.int64)
    )
    depth = total_nodes = 0
    active = np.arange(len(pre_tokens))
    nodes = np.zeros(len(pre_tokens), np.int64)
    positions = offsets[:-1]
    while len(active) > (_LONE_BRANCHES if depth >= _USUAL_DEPTH else 0):
        depth += 1
        edges, nodes = np.unique(nodes << 8 | data[positions], return_inverse=True)
        level = level.children(edges >> 8, edges & 255, vocabulary)
        total_nodes += len(edges)
        at_end = positions + 1 == offsets[active + 1]
        terminals = level.first[nodes[at_end] + 1] - 1
        token_counts[active[at_end]], scores[active[at_end]] = (
            level.tokens[terminals],
            level.scores[terminals],
        )
        active = active[~at_end]
        nodes = nodes[~at_end]
        positions = positions[~at_end] + 1
    for index, node, position in zip(active, nodes, positions):
        suffix = data[position : offsets[index + 1]].tobytes()
        token_counts[index], scores[index] = level.follow(node, suffix, vocabulary)
        total_nodes += len(suffix)
    return token_counts, scores * SCORE_UNIT, total_nodes


def count_tokens(docs: DataFrame, piece_scores: Mapping[bytes, float]) -> DataFrame:
    """Return ``n_tokens`` and ``log_probability`` of each document's most probable segmentation, and ``n_pre_tokens``.

    As in SentencePiece, the text is prefixed with a space and out-of-vocabulary characters fall back to bytes. A null
    or empty text has no tokens.

    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored regardless of name. Empty input returns no rows.
    """
    vocabulary = Vocabulary.of(piece_scores)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            slice_batches(batches), lambda batch: batch.nbytes, _TRIE_BYTES
        ):
            pre_tokens, pre_token_counts = zip(
                *[vocabulary.pre_tokens(batch["text"]) for batch in chunk]
            )
            encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
            token_counts, scores, _ = segment(encoded.dictionary, vocabulary)
            bounds, occurrences = (
                lengths_to_offsets(np.concatenate(pre_token_counts)),
                encoded.indices.to_numpy(),
            )
            sums = [
                np.diff(np.append(0, np.cumsum(values[occurrences]))[bounds])
                for values in (token_counts, scores)
            ]
            doc_ids = pa.concat_arrays([batch["doc_id"] for batch in chunk])
            yield pa.record_batch(
                [doc_ids, *sums, np.diff(bounds)], list(_COUNT_COLUMN_TYPES)
            )

    normalized_text = expr(
        f"if(text = '', '', ' ' || replace(text, '{_SPACE_MARK}', ' '))"
    )
    return (
        corpus.texts(docs)
        .withColumn("text", normalized_text)
        .mapInArrow(count_partition, to_ddl(_COUNT_COLUMN_TYPES))
    )
