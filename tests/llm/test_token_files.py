"""Tests for the rANS codec, the token file format and lossless round trips of tokenizer output."""

import io
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.errors import InputError
from starsift.llm import queries, rans, token_files
from starsift.llm.token_format import CorruptTokenFileError, TokenFile, encode_file
from starsift.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm import corpora

EDGE_CASE_CHARS = [
    *"ab Z.,!?;:'\n\t\r\x0b\x1c\0-7éàÿ×\x85\xa0\u1680\u2003\u2028\u205f\u3000語😀"
]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def skewed_ids() -> np.ndarray:
    return np.minimum(np.random.default_rng(1).zipf(1.3, 100_003), 70_000)


@corpora.needs_tokenizers
@pytest.mark.parametrize(
    "name, by_words", [(queries.TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_words):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(25))) for _ in range(3_000)
    ]
    chunks = [texts[:10], ["", ""], texts[10:]]
    encoder = Encoder.from_file(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert (encoder.token_bytes is not None) == by_words
    for chunk, (ids, offsets) in zip(
        chunks, encoder.encode([pa.array(chunk) for chunk in chunks]), strict=True
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in chunk
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_blocks_decode_independently_and_approach_entropy_bound(skewed_ids):
    counts = np.bincount(skewed_ids)
    frequencies = rans.build_frequency_table(counts)
    chunks = np.split(skewed_ids, [1, 33, 40_000])
    blocks = rans.encode(chunks, frequencies)
    for chunk, block in zip(chunks, blocks):
        assert rans.decode([block], frequencies)[0].tolist() == chunk.tolist()
    entropy = -np.log2(counts[skewed_ids] / len(skewed_ids)).sum()
    assert 32 * sum(len(block.words) for block in blocks) < 1.01 * entropy


def test_single_symbol_alphabet_encodes_to_zero_words():
    frequencies = rans.build_frequency_table(np.array([0, 5]))
    [block] = rans.encode([np.ones(1000, int)], frequencies)
    assert (
        len(block.words) == 0
        and rans.decode([block], frequencies)[0].tolist() == [1] * 1000
    )


def test_corruption_is_detected_and_isolated_to_affected_block(skewed_ids):
    content = encode_file(
        np.array([-3, 9]), np.array([3, 100_000]), skewed_ids, block_tokens=4096
    )

    def flip_bit(offset: int) -> io.BytesIO:
        return io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )

    # Simulate corruption by flipping a single bit.
    file = TokenFile(flip_bit(len(content) - 600))
    assert file.tokens(5_000, 90_000).tolist() == skewed_ids[5_000:90_000].tolist()
    with pytest.raises(CorruptTokenFileError, match="Block 24"):
        list(file.runs())
    for stream in (flip_bit(0), flip_bit(9), flip_bit(100), io.BytesIO(content[:-1])):
        with pytest.raises(CorruptTokenFileError):
            list(TokenFile(stream).runs())


@corpora.needs_tokenizers
def test_multi_file_round_trip_preserves_document_order(
    spark, tmp_path, tokenizer_file
):
    texts = corpora.generate_overlapping_texts(1)
    output_dir = str(tmp_path / "token files")
    manifest = token_files.write_token_files(
        corpora.make_documents_df(spark, texts), output_dir, tokenizer_file
    ).collect()
    assert len(manifest) > 1 and {row.file for row in manifest} == {
        file.name for file in Path(output_dir).glob("*.rans")
    }
    Path(output_dir, "tokens-of-a-lost-task.rans").write_bytes(b"half a file")

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokens_by_doc = {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        + [0]
        for doc_id in sorted(texts)
    }
    offsets = itertools.accumulate(map(len, tokens_by_doc.values()), initial=0)
    results = corpora.index_by_doc_id(token_files.read_token_files(spark, output_dir))
    assert {doc_id: tuple(row.values()) for doc_id, row in results.items()} == {
        doc_id: (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
            ids,
        )
        for (doc_id, ids), offset in zip(tokens_by_doc.items(), offsets)
    }
    with pytest.raises(InputError, match="already holds"):
        token_files.write_token_files(
            corpora.make_documents_df(spark, texts), output_dir, tokenizer_file
        )
