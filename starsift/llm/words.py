"""Vectorised tokenisation and word hashing for Arrow batches, without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_VECTORISED_WORD_BYTES = 32

Item = TypeVar("Item")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_bytes`` of text and ``SLICE_ROWS`` rows. An oversized text gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into byte strings at the given ascending offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at every offset, including the end, as a uint64. The data is right-padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte ranges of ``data``. Text i spans word indices ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, without normalising the words."""
        data, offsets = get_bytes_and_offsets(texts)
        return cls._where((data != 32) & (data - np.uint8(9) > 4), data, offsets)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenise on whitespace and punctuation (ASCII, Latin-1 and U+2000 to U+203F)."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        word_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        latin_punct = np.flatnonzero(data == 0xC2)
        gen_punct = np.flatnonzero(data == 0xE2)
        gen_punct = gen_punct[data[gen_punct + 1] == 0x80]
        word_mask[
            np.concatenate(
                [latin_punct, latin_punct + 1, gen_punct, gen_punct + 1, gen_punct + 2]
            )
        ] = False
        return cls._where(word_mask, data, offsets)

    @classmethod
    def _where(
        cls, word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = word_mask[1:] & word_mask[:-1]
        is_mid_word[offsets] = False
        starts = np.flatnonzero(word_mask > is_mid_word[:-1])
        ends = np.flatnonzero(word_mask > is_mid_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            split_at_offsets(self.data, bounds)
            .take(np.arange(len(self)) * 2)
            .view(pa.large_string())
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
        hashes = mix64(
            (blocks[self.starts] & masks[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & masks[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def hash_word_sequences(
    hashes: np.ndarray, offsets: Sequence[int], starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the sequence of words at the given ``offsets`` from each start, or from every word by default.

    The caller is responsible for handling text boundaries.
    """
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes if starts is None else starts), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += (
            padded[offset : offset + len(hashes)]
            if starts is None
            else padded[offset:][starts]
        )
    return mix64(combined)
