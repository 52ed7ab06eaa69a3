"""The ``.rans`` file format: compressed token ids of consecutive documents, with block-level random access.

All numbers are little-endian. File layout:

    header        magic bytes, then as uint32: document count, symbol count, block count, tokens per block,
                  directory size in bytes, directory CRC-32
    directory     zlib-compressed:
      doc_ids     int64 per document
      lengths     uint32 per document: token count
      frequencies uint32 per symbol: frequency table shared by all blocks
      checkpoints per block: word offset, word count, CRC-32 of the token ids, rANS lane states
    words         uint32: the rANS streams of all blocks
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from starsift.llm import rans
from starsift.llm.arrays import lengths_to_offsets

BLOCK_TOKENS = 1 << 15

_MAGIC = b"TOKRANS1"
_HEADER_LAYOUT = "<8s6I"
_CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<i8"),
        ("words", "<i4"),
        ("crc", "<u4"),
        ("states", "<i8", rans.LANES),
    ]
)
_BLOCKS_PER_BATCH = 128


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian uint32."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_file(
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    ids: np.ndarray,
    block_tokens: int = BLOCK_TOKENS,
) -> bytes:
    """Serialize documents as a token file. ``ids`` holds their concatenated token ids."""
    blocks = [
        ids[start : start + block_tokens] for start in range(0, len(ids), block_tokens)
    ]
    batches = [
        blocks[start : start + _BLOCKS_PER_BATCH]
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
    ]
    n_symbols = int(ids.max()) + 1
    frequencies = rans.build_frequency_table(
        sum(
            np.bincount(np.concatenate(batch), minlength=n_symbols) for batch in batches
        )
    )
    encoded = [block for batch in batches for block in rans.encode(batch, frequencies)]

    checkpoints = np.zeros(len(blocks), _CHECKPOINT_DTYPE)
    checkpoints["words"] = [len(block.words) for block in encoded]
    checkpoints["first_word"] = lengths_to_offsets(checkpoints["words"])[:-1]
    checkpoints["crc"] = [checksum(block) for block in blocks]
    checkpoints["states"] = [block.states for block in encoded]
    sections = (
        doc_ids.astype("<i8"),
        lengths.astype("<u4"),
        frequencies.astype("<u4"),
        checkpoints,
    )
    directory = zlib.compress(b"".join(section.tobytes() for section in sections), 1)
    sizes = (len(doc_ids), n_symbols, len(blocks), block_tokens, len(directory))
    header = struct.pack(
        _HEADER_LAYOUT, _MAGIC, *sizes, zlib.crc32(directory, checksum(np.array(sizes)))
    )
    return b"".join(
        [header, directory, *[block.words.astype("<u4").tobytes() for block in encoded]]
    )


class TokenFile:
    """A reader for a seekable token file. Loads the directory up front and reads token blocks on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        magic, *sizes, crc = struct.unpack(
            _HEADER_LAYOUT, self._read(struct.calcsize(_HEADER_LAYOUT))
        )
        n_documents, n_symbols, _, self._block_tokens, directory_bytes = sizes
        if magic != _MAGIC:
            raise CorruptTokenFileError("This is no token file.")
        directory = self._read(directory_bytes)
        if zlib.crc32(directory, checksum(np.array(sizes))) != crc:
            raise CorruptTokenFileError("The directory does not match its checksum.")
        self._words_at = stream.tell()
        section_offsets = np.cumsum([8 * n_documents, 4 * n_documents, 4 * n_symbols])
        decompressed = np.frombuffer(zlib.decompress(directory), np.uint8)
        doc_ids, lengths, frequencies, checkpoints = np.split(
            decompressed, section_offsets
        )
        self.doc_ids = doc_ids.view("<i8")
        self.offsets = lengths_to_offsets(lengths.view("<u4").astype(np.int64))
        self._frequencies = frequencies.view("<u4").astype(np.int64)
        self._checkpoints = checkpoints.view(_CHECKPOINT_DTYPE)

    def _read(self, n_bytes: int) -> bytes:
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise CorruptTokenFileError("The file is cut short.")
        return data

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading and verifying only the blocks that contain them."""
        first_block = start // self._block_tokens
        block_size = self._block_tokens
        checkpoints = self._checkpoints[first_block : -(-end // block_size)]
        self._stream.seek(self._words_at + 4 * int(checkpoints["first_word"][0]))
        blocks = []
        for block_index, checkpoint in enumerate(checkpoints, first_block):
            words = np.frombuffer(self._read(4 * int(checkpoint["words"])), "<u4")
            blocks.append(
                rans.Block(
                    min(block_size, int(self.offsets[-1]) - block_index * block_size),
                    checkpoint["states"],
                    words,
                )
            )
        decoded = rans.decode(blocks, self._frequencies)
        for block_index, (ids, crc) in enumerate(
            zip(decoded, checkpoints["crc"]), first_block
        ):
            if checksum(ids) != crc:
                raise CorruptTokenFileError(
                    f"Block {block_index} does not match its checksum."
                )
        return np.concatenate(decoded)[
            start - first_block * block_size : end - first_block * block_size
        ]

    def runs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield all documents in size-bounded batches, as (document slice, concatenated token ids) pairs."""
        start = 0
        while start < len(self.doc_ids):
            max_offset = self.offsets[start] + _BLOCKS_PER_BATCH * self._block_tokens
            end = max(
                int(np.searchsorted(self.offsets, max_offset, "right")) - 1, start + 1
            )
            yield slice(start, end), self.tokens(
                int(self.offsets[start]), int(self.offsets[end])
            )
            start = end
