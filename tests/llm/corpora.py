"""Helpers for small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "count",
    "spans",
    "shard",
    "score",
    "position",
    "class_id",
    "start",
    "size",
    "contaminated",
    "a.`b",
]

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set."
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "va",
    "dor",
    "ña",
    "pel",
    "qui",
    "zo",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words. Short words are likely to repeat."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    parts = text.split(" ")
    for position in rng.sample(range(len(parts)), num_replacements):
        parts[position] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


def generate_overlapping_texts(seed: int, count: int = 60) -> dict[int, str | None]:
    """Generate texts that share passages of varying lengths and offsets, plus edge-case texts."""
    rng = random.Random(seed)
    passages = [words(rng, 90) for _ in range(5)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(60)
            parts += rng.choice(passages)[start : start + rng.randint(8, 30)] + words(
                rng, rng.randrange(15)
            )
        texts.append(rng.choice([" ", " ", " ", "\n", " \t"]).join(parts))
    texts += [
        None,
        "",
        " \n ",
        "one",
        texts[0],
        texts[0],
        "a" * 700,
        "ab " * 300,
        "\0" * 150,
        "é😀 x " * 60,
    ]
    texts += [
        " ".join(rng.choices("xy", k=3000)),
        "w" * 40 + " " + generate_text(rng, 30),
    ]
    return dict(
        zip([-(2**62), 2**62 + 1, *rng.sample(range(-50, 5000), len(texts) - 2)], texts)
    )


def make_documents_df(spark, texts: dict[int, str | None], num_partitions: int = 3):
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def index_by_doc_id(df) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_side_tables(data_dir: Path, labels: list[tuple], items: list[tuple]) -> None:
    """Write the labels table from ``(doc_id, toxic)`` pairs and the benchmark table from ``(item_id, text)`` pairs."""
    for name, rows, columns in (
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        ("benchmark", items, {"item_id": pa.int64(), "text": pa.string()}),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
