"""Executor-side term counting for one Arrow batch of texts.

Terms are the unigrams and bigrams left after removing stop words and single-character words. Spark's higher-order
functions can express this too, but they are interpreted and build a string for every bigram. Dictionary-encoding the
words once per batch and pairing their IDs is about five times faster.
"""

import string
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATORS_TO_SPACES = bytes(
    byte if chr(byte) in string.ascii_lowercase + string.digits else ord(" ")
    for byte in range(256)
)

# Long texts produce many terms, so tasks emit term rows in batches of this size.
MAX_ROWS_PER_BATCH = 100_000


class Occurrences(NamedTuple):
    """All term occurrences in a batch. Occurrence i is ``terms[term_ids[i]]`` in row ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    term_ids: np.ndarray

    def within(self, vocabulary: pa.Array) -> "Occurrences":
        """Drop out-of-vocabulary terms and remap term IDs to vocabulary indices."""
        vocab_indices = (
            pc.index_in(self.terms, vocabulary).fill_null(-1).to_numpy()[self.term_ids]
        )
        in_vocab = vocab_indices >= 0
        return Occurrences(vocabulary, self.rows[in_vocab], vocab_indices[in_vocab])

    def in_every_row(self, term: str, num_rows: int) -> "Occurrences":
        """Return a copy with one occurrence of a new term added to each of ``num_rows`` rows."""
        return Occurrences(
            terms=pa.concat_arrays([self.terms, pa.array([term])]),
            rows=np.concatenate([self.rows, np.arange(num_rows)]),
            term_ids=np.concatenate(
                [self.term_ids, np.full(num_rows, len(self.terms))]
            ),
        )

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (row, term ID, count) arrays, sorted by row and term ID."""
        num_terms = max(len(self.terms), 1)
        flat_indices, counts = np.unique(
            self.rows * num_terms + self.term_ids, return_counts=True
        )
        return *np.divmod(flat_indices, num_terms), counts

    def weighted(self, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sublinear TF-IDF, (1 + ln count) * idf, L2-normalised per row, in the same layout as ``counted``."""
        rows, term_ids, counts = self.counted()
        tfidf = (1 + np.log(counts)) * idf[term_ids]
        norms = np.sqrt(np.bincount(rows, tfidf * tfidf))
        return rows, term_ids, tfidf / np.where(norms > 0, norms, 1)[rows]

    def scores(self, idf: np.ndarray, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return linear scores of ``num_rows`` texts for each row of ``weights``, whose last entry is the intercept."""
        rows, term_ids, tfidf = self.weighted(idf)
        return np.array(
            [
                coefs[-1] + np.bincount(rows, tfidf * coefs[term_ids], num_rows)
                for coefs in weights
            ]
        )


def find_terms(texts: pa.Array, stop_words: list[str]) -> Occurrences:
    """Extract unigrams and bigrams from texts already normalised by ``lowercase_and_strip_urls``."""
    texts = texts.cast(pa.string())
    validity, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(bytes(data or b"").translate(_SEPARATORS_TO_SPACES))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            pa.string(),
            len(texts),
            [validity, offsets, cleaned_data],
            offset=texts.offset,
        )
    )
    words, word_ids = dictionary_encode(tokens.flatten())
    word_mask = pc.and_not(
        pc.greater(pc.binary_length(words), 1),
        pc.is_in(words, pa.array(stop_words, pa.string())),
    )
    word_mask_np = word_mask.to_numpy(zero_copy_only=False)
    token_mask = word_mask_np[word_ids]
    rows = pc.list_parent_indices(tokens).to_numpy()[token_mask]
    words = words.filter(word_mask)
    word_ids = (np.cumsum(word_mask_np) - 1)[word_ids[token_mask]]

    same_row = rows[:-1] == rows[1:]
    bigrams, bigram_ids = dictionary_encode(
        pa.array(word_ids[:-1][same_row] * len(words) + word_ids[1:][same_row])
    )
    first, second = np.divmod(bigrams.to_numpy(), max(len(words), 1))
    return Occurrences(
        terms=pa.concat_arrays(
            [
                words,
                pc.binary_join_element_wise(words.take(first), words.take(second), " "),
            ]
        ),
        rows=np.concatenate([rows, rows[1:][same_row]]),
        term_ids=np.concatenate([word_ids, len(words) + bigram_ids]),
    )


def iter_column_batches(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield slices of equal-length columns with at most ``MAX_ROWS_PER_BATCH`` rows each."""
    for start in range(0, len(columns[0]), MAX_ROWS_PER_BATCH):
        yield [column[start : start + MAX_ROWS_PER_BATCH] for column in columns]


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values, including null, and each value's index in it."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def get_group_first_indices(keys: list[pa.Array], num_rows: int) -> np.ndarray:
    """Return, for each row, the index of the first row with the same grouping keys."""
    first_indices = np.zeros(num_rows, np.int64)
    for key in keys:
        _, starts, group_ids = np.unique(
            first_indices * num_rows + dictionary_encode(key)[1],
            return_index=True,
            return_inverse=True,
        )
        first_indices = starts[group_ids]
    return first_indices
