"""End-to-end pipeline tests and SQL parity tests for queries. The insults are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import mixing, queries, queries_sql, token_files
from starsift.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, run_sql
from tests.llm import corpora


def write_documents(data_dir, texts: dict, sources: dict) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "source": sources.get(doc_id)}
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, corpora.DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_bytes, queries_sql.REPEATED_BYTES_SQL),
        (queries.repeated_words, queries_sql.REPEATED_WORDS_SQL),
    ],
    ids=["bytes", "words"],
)
def test_digests_match_reference_sql(spark, tmp_path, query, statement):
    data_dir = write_documents(tmp_path, corpora.generate_overlapping_texts(11), {})
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


@corpora.needs_tokenizers
def test_token_files_reflect_every_stage(spark, tmp_path):
    rng = random.Random(1)
    sources = dict(enumerate(["books"] * 30 + ["news"] * 30 + ["web"] * 270))
    texts, leaked_text = {
        doc_id: corpora.generate_text(rng, 400) for doc_id in sources
    }, corpora.generate_text(rng, 25)
    toxic_ids = [0, 1, 2, 30, 31, 32]
    texts |= {doc_id: f"You grubber. {texts[doc_id]} grubber" for doc_id in toxic_ids}
    texts |= {
        4: texts[3],
        34: corpora.replace_random_words(rng, texts[33], 3),
        5: f"{texts[5]} {leaked_text}",
        35: f"{leaked_text} {texts[35]}",
    }
    data_dir = write_documents(tmp_path, texts, sources)
    corpora.write_side_tables(
        tmp_path,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(1, 100)],
        [(1, leaked_text)],
    )

    manifest = corpora.index_by_doc_id(corpus_pipeline.run(spark, data_dir))
    assert manifest.keys() & range(60) == set(range(60)) - {*toxic_ids, 4, 34, 5, 35}
    assert Counter(map(sources.get, manifest))["web"] == pytest.approx(
        (270 * 25) ** 0.5, rel=0.12
    )
    first_third = Counter(
        map(
            sources.get,
            sorted(manifest, key=lambda doc_id: manifest[doc_id]["start"])[
                : len(manifest) // 3
            ],
        )
    )
    assert 4 <= first_third["books"] <= 12 and 4 <= first_third["news"] <= 12
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    token_rows = corpora.index_by_doc_id(
        token_files.read_token_files(spark, manifest[3]["folder"])
    )
    assert {
        doc_id: tokenizer.decode(row["ids"][:-1]) for doc_id, row in token_rows.items()
    } == {doc_id: texts[doc_id] for doc_id in manifest}


def make_documents_with_block_counts(spark, sizes: dict[str, list[int]]):
    """Build documents for each source that fill exactly the given numbers of blocks."""
    rows = [
        (source, size, "x" * (size * mixing.BLOCK_CHARS - 1))
        for source in sizes
        for size in sizes[source]
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows, "doc_id long, source string, blocks int, text string"
    )


def test_source_lag_is_bounded_by_half_the_document_length(spark):
    docs_df = make_documents_with_block_counts(
        spark, {"books": [20, 20], "news": [1] * 40}
    )
    blocks_written = Counter()
    for row in corpus_pipeline.balance_sources(spark, docs_df, "").collect():
        blocks_written[row.source] += row.blocks
        assert abs(blocks_written["books"] - blocks_written["news"]) <= 20 / 2 + 1
    assert blocks_written == {"books": 40, "news": 40}


def test_document_mostly_over_quota_is_emitted_last_without_truncation(spark):
    docs_df = make_documents_with_block_counts(
        spark, {"books": [36], "news": [1] * 4, "web": [1] * 4}
    )
    mixed_rows = corpus_pipeline.balance_sources(spark, docs_df, "").collect()
    assert mixed_rows[-1].source == "books" and sorted(mixed_rows) == sorted(
        docs_df.collect()
    )


@corpora.needs_tokenizers
def test_in_memory_rows_are_encoded_in_doc_id_order(spark):
    manifest_df = corpus_pipeline.encode_tokens(
        spark, corpora.make_documents_df(spark, {5: "b", 2: "a", 9: None}), ""
    )
    assert sorted(manifest_df.select("start", "doc_id").collect()) == [
        (0, 2),
        (2, 5),
        (4, 9),
    ]
