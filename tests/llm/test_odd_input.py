"""Test every operator and stage on empty tables, nulls, duplicate rows, very long texts and column name conflicts."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import corpus, queries
from starsift.llm.fingerprints import fingerprint_documents
from starsift.workspace import run_in_parallel
from tests.llm import corpora

pytestmark = corpora.needs_tokenizers

LEAKED_TEXT = corpora.generate_text(random.Random(1), 30)
LONG_TEXT = " ".join(f"w{i}" for i in range(100_000))
TEXTS = {
    1: None,
    2: "",
    3: LONG_TEXT,
    4: "z" * 200_000,
    5: LEAKED_TEXT,
    6: LEAKED_TEXT,
    7: "you idiot",
    8: "the greater text",
}


def document_fingerprints(spark, data_dir: str):
    return fingerprint_documents(corpus.read(spark, data_dir))


def write_corpus(
    data_dir, rows: list[dict], labels: list[tuple], items: list[tuple]
) -> str:
    documents = pa.Table.from_pylist(rows, corpora.DOCUMENTS_SCHEMA)
    for name in corpora.CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    pq.write_table(documents, data_dir / "documents.parquet")
    corpora.write_side_tables(data_dir, labels, items)
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    """Return the directories of an edge-case corpus and an empty corpus. The insult is synthetic test data."""
    rows = [
        {"doc_id": doc_id, "text": text, "source": "web" if doc_id == 8 else None}
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        rows[4],
        {"doc_id": 8, "text": "a lesser text"},
        {"doc_id": None, "text": LEAKED_TEXT},
        {},
    ]
    labels = [(7, None), (None, 1), (3, 0), (3, 0)]
    items = [(1, LEAKED_TEXT), (1, LEAKED_TEXT), (None, None)]
    edge_case_dir = write_corpus(tmp_path_factory.mktemp("odd"), rows, labels, items)
    return [edge_case_dir, write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])]


@pytest.fixture
def on_both(spark, folders, set_conf):
    """Provide a runner that returns a job's edge-case rows, asserting empty input gives no rows and the same schema."""
    set_conf("spark.sql.shuffle.partitions", 2)

    def run(job) -> list[dict]:
        result, empty = run_in_parallel(
            spark,
            *[partial(lambda path: job(path).toArrow(), path) for path in folders],
        )
        assert len(empty) == 0 and (empty.schema.names, empty.schema.types) == (
            result.schema.names,
            result.schema.types,
        )
        return result.to_pylist()

    return run


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (
            queries.repeated_bytes,
            "n_removed",
            {1: 0, 3: 0, 4: 199_999, 5: 0, 6: len(LEAKED_TEXT.encode())},
        ),
        (queries.repeated_words, "n_removed", {1: 0, 3: 0, 5: 0, 6: 30}),
        (queries.near_duplicates, "class_id", {1: 1, 2: 1, 3: 3, 5: 5, 6: 5}),
        (queries.benchmark_overlap, "n_overlapping", {1: 0, 3: 0, 5: 30, 6: 30}),
        (
            queries.language_model_scores,
            "n_tokens",
            {1: 1, 2: 1, 3: 100_001, 4: 2, 5: 31},
        ),
        (queries.toxicity_scores, "predicted", {1: 0, 2: 0, 3: 0, 7: 1}),
        (queries.document_token_counts, "n_tokens", {1: 0, 2: 0, 8: 3}),
        (queries.token_id_files, "n_tokens", {1: 1, 2: 1, 8: 4}),
        (document_fingerprints, "doc_id", {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_returns_one_row_per_document(spark, on_both, query, column, expected):
    rows = on_both(partial(query, spark))
    assert sorted(row["doc_id"] for row in rows) == list(TEXTS)
    assert all(value is not None for row in rows for value in row.values())
    assert {row["doc_id"]: row[column] for row in rows}.items() >= expected.items()


def test_null_source_is_mixed_as_separate_source(spark, on_both):
    chunks = on_both(partial(queries.source_mix, spark))
    assert {chunk["doc_id"] for chunk in chunks if chunk["source"] is None} >= {3, 4}
    assert sum(chunk["length"] for chunk in chunks) == 8192 * len(
        {chunk["slot"] for chunk in chunks}
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", {1, 2, 3, 4, 5, 6, 8}),
        ("near_dedup", {1, 3, 4, 5, 7, 8}),
        ("decontamination", {1, 2, 3, 4, 7, 8}),
    ]
    + [("mixing", None), ("token_output", set(TEXTS))],
)
def test_each_stage_keeps_expected_rows_intact(spark, on_both, name, kept):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    rows = on_both(
        lambda data_dir: apply_stage(spark, corpus.read(spark, data_dir), data_dir)
    )
    actual = {row["doc_id"]: row for row in rows}
    assert len(actual) == len(rows) and (
        actual.keys() == kept if kept else {8} < actual.keys() < TEXTS.keys()
    )
    if name != "token_output":
        assert list(actual[8]) == [
            *corpora.DOCUMENTS_SCHEMA.names,
            *corpora.CONFLICTING_COLUMNS,
        ]
        assert list(actual[8].values()) == [
            8,
            TEXTS[8],
            None,
            "web",
            None,
            *corpora.CONFLICTING_COLUMNS,
        ]
