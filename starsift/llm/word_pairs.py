"""Encode texts as bigrams of word codes and assign each bigram to a model partition (cell).

The most frequent words are encoded by rank, and all others by 62 bits of their hash. Rare words are never collapsed
into an unknown token; ranks just compress well and identify the rarer word of a bigram. Bigrams are partitioned by
that word, which avoids skew by spreading the bigrams of a very common word across all cells.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, floor, log2

from starsift.llm import parcels
from starsift.llm.arrays import runs
from starsift.llm.staging import stage
from starsift.llm.words import Words, chunk_by_size, slice_batches

RANKED_WORDS = 1 << 20
TOKENS_PER_BUNDLE = 1_500_000

# Code of the end-of-text token, which also serves as the context of a text's first word.
END = 0
_HASHED = 1 << 62


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash codes of all tokens, plus each document's id and token count."""
    words = Words.between_spaces(pc.ascii_lower(batch["text"]))
    codes = (words.hashes() >> np.uint64(2)).view(np.int64) | _HASHED
    return (
        np.insert(codes, words.first[1:], END),
        batch["doc_id"].to_numpy().copy(),
        words.counts() + 1,
    )


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for chunk in chunk_by_size(
        map(_hash_tokens, slice_batches(batches)),
        lambda tokens: len(tokens[0]),
        TOKENS_PER_BUNDLE,
    ):
        yield [np.concatenate(parts) for parts in zip(*chunk)]


def rank_words(docs: DataFrame, n_shards: int) -> np.ndarray:
    """Return the end token's code, then the hashes of up to ``RANKED_WORDS`` repeated words by descending frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _, _ in _iter_token_chunks(batches):
            tokens.sort()
            starts, counts = runs(tokens)
            yield parcels.partition_records(
                tokens[starts] % n_shards,
                "words",
                {"word": tokens[starts], "count": counts},
            )

    def merge_counts(inbox: parcels.ShardInbox) -> Iterator[pa.RecordBatch]:
        partial_counts = inbox.all("words")
        word_indices, words = pd.factorize(partial_counts["word"])
        counts = np.bincount(word_indices, partial_counts["count"]).astype(np.int64)
        yield pa.record_batch(
            parcels.select(
                {"word": words, "count": counts}, (counts > 1) & (words != END)
            )
        )

    schema = pa.schema({"word": pa.int64(), "count": pa.int64()})
    words = stage(
        parcels.map_shards(
            parcels.map_and_route(count_words, docs, n_shards, parcels.summed),
            merge_counts,
            schema,
        )
    )
    words = words.withColumn("grade", floor(8 * log2("count")))
    bins = words.groupBy("grade").agg(count("*")).orderBy(desc("grade")).collect()
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(bins, np.cumsum([n for _, n in bins]))
        if total <= RANKED_WORDS
    ]
    top_words = (
        words.where(col("grade").isin(top_bins)).select("word", "count").toArrow()
    )
    return np.append(
        END,
        top_words.sort_by([("count", "descending"), ("word", "ascending")])[
            "word"
        ].to_numpy(),
    )


class BigramChunk:
    """A chunk of tokenised texts. ``contexts`` and ``dishes`` (target words) index into the vocabulary ``codes``."""

    def __init__(
        self,
        rank_index: pd.Index,
        tokens: np.ndarray,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
    ):
        self.dishes, unique_hashes = pd.factorize(tokens)
        ranks = rank_index.get_indexer(unique_hashes)
        codes = np.where(ranks >= 0, ranks, unique_hashes)
        order = np.argsort(codes)
        inverse_order = np.empty(len(codes), np.int32)
        inverse_order[order] = np.arange(len(codes))
        self.codes, self.dishes = codes[order], inverse_order[self.dishes]
        self.contexts = np.roll(self.dishes, 1)
        self.doc_ids, self.lengths = doc_ids, lengths


def iter_bigram_chunks(
    ranked_words: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[BigramChunk]:
    """Iterate over all of a task's texts in chunks with a bounded number of tokens."""
    rank_index = pd.Index(ranked_words)
    return (BigramChunk(rank_index, *chunk) for chunk in _iter_token_chunks(batches))


def encode_cell_bigrams(
    contexts: np.ndarray, targets: np.ndarray, n_cells: int
) -> tuple[np.ndarray, parcels.Records]:
    """Return each bigram's cell id and a compact encoding that omits the part implied by that id."""
    rarer, cell_ids = np.divmod(np.maximum(contexts, targets), n_cells)
    return cell_ids, {
        "rarer": rarer,
        "commoner": np.minimum(contexts, targets),
        "rarer_first": contexts > targets,
    }


def decode_cell_bigrams(
    bigrams: parcels.Records, cell_id: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a cell's bigrams into context and target word codes."""
    rarer = bigrams["rarer"] * n_cells + cell_id
    commoner = bigrams["commoner"]
    rarer_first = bigrams["rarer_first"]
    return np.where(rarer_first, rarer, commoner), np.where(
        rarer_first, commoner, rarer
    )
