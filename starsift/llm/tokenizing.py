"""Encode text with the ``tokenizers`` library, tokenizing each distinct word once when that gives identical ids."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.errors import InputError
from starsift.llm.arrays import lengths_to_offsets, concat_ranges
from starsift.llm.words import split_at_offsets, get_bytes_and_offsets

_SPLIT_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 2_000

# A word of Latin letters with an optional leading space. The byte-level pre-tokenizer never splits these further.
_ONE_PRE_TOKEN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir or not Path(tokenizer_dir, file_name).is_file():
        raise InputError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return str(Path(tokenizer_dir, file_name))


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross ``_split_words`` boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        [pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")]
        == ["ByteLevel", False, True]
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_TO_UNICODE)
        and not config.get("normalizer")
        and all(
            all(
                33 <= ord(char) < 127 and char not in _SPLIT_PUNCTUATION
                for char in added_token["content"]
            )
            and not (
                added_token["lstrip"]
                or added_token["rstrip"]
                or added_token["single_word"]
            )
            for added_token in config.get("added_tokens", [])
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace runs and between a letter and punctuation; return words and per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > 32)
    # Whitespace runs must not be split. Non-ASCII whitespace has one of these values as its second-to-last UTF-8 byte.
    penultimate = data[:-2]
    is_boundary[2:-1] &= (
        (penultimate != 0xC2)
        & (penultimate != 0x9A)
        & (penultimate != 0x80)
        & (penultimate != 0x81)
    )
    is_punctuation = np.logical_or.reduce(
        [data[1:] == ord(char) for char in _SPLIT_PUNCTUATION]
    )
    is_boundary[1:-1] |= is_punctuation & ((data[:-1] | 32) - np.uint8(ord("a")) < 26)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return split_at_offsets(data, bounds).cast(pa.binary()).view(
        pa.string()
    ), np.searchsorted(bounds, offsets)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``token_bytes`` holds the byte length of each token, or None if the tokenizer does not support per-word encoding.
    """

    definition: str
    id_type: np.dtype
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        definition = Path(path).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        can_encode_per_word = _splits_at_words(json.loads(definition))
        return cls(
            definition,
            np.min_scalar_type(len(lengths)),
            lengths if can_encode_per_word else None,
        )

    def encode(self, chunks: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids and per-text offsets for each chunk of texts."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.token_bytes is None:
            return [self._encode_whole(tokenizer, texts) for texts in chunks]
        words_by_chunk, offsets_by_chunk = zip(*map(_split_words, chunks))
        encoded = pa.chunked_array(words_by_chunk).dictionary_encode().combine_chunks()
        del words_by_chunk
        ids, starts, lengths = self._encode_distinct(tokenizer, encoded.dictionary)
        results = []
        bounds = np.cumsum([offsets[-1] for offsets in offsets_by_chunk])
        for offsets, word_ids in zip(
            offsets_by_chunk, np.split(encoded.indices.to_numpy(), bounds[:-1])
        ):
            counts = lengths.take(word_ids)
            results.append(
                (
                    ids.take(concat_ranges(starts.take(word_ids), counts)),
                    lengths_to_offsets(counts)[offsets],
                )
            )
        return results

    def _encode_whole(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        id_arrays = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(id_arrays), lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _encode_distinct(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each word's offset and token count as derived from byte lengths."""
        is_plain = pc.match_substring_regex(words, _ONE_PRE_TOKEN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_plain, kind="stable")
        n_plain = int(is_plain.sum())
        words = words.take(order)
        ids = [np.zeros(0, self.id_type)]
        for start, end, encode_fn in (
            (0, n_plain, _encode_plain_words),
            (n_plain, len(words), _encode_with_full_tokenizer),
        ):
            for batch_start in range(start, end, _WORDS_PER_CALL):
                batch = words[batch_start : min(batch_start + _WORDS_PER_CALL, end)]
                ids.append(np.array(encode_fn(tokenizer, batch), self.id_type))
        ids = np.concatenate(ids)
        inverse_order = np.argsort(order)
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), get_bytes_and_offsets(words)[1]
        ).astype(np.int32)
        return ids, offsets[inverse_order], np.diff(offsets)[inverse_order]


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> list[int]:
    """Encode words directly with the tokenizer's model. Pre-tokenizing would double the runtime for the same result."""
    data, offsets = get_bytes_and_offsets(words)
    byte_level_words = (
        np.insert(_BYTE_TO_UNICODE[data], offsets[1:-1], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split(" ")
    )
    return [
        token.id
        for tokens in map(tokenizer.model.tokenize, byte_level_words)
        for token in tokens
    ]


def _encode_with_full_tokenizer(tokenizer: Tokenizer, words: pa.Array) -> list[int]:
    return tokenizer.encode_batch_fast(
        [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
    )[0].ids
