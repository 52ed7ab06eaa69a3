"""Tests for CSV delivery ingestion. All malformed files are synthetic."""

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starsift.errors import InputError
from starsift.functions import csv_text
from starsift.plans import exports
from starsift.schema import EXPORT_SCHEMA
from starsift.sources import deliveries
from starsift.sources.outputs import OutputFolder
from tests import awkward
from tests.builders import to_csv_text, make_dataframe, make_raw_row
from tests.compare import assert_same_rows, collect_rows


def random_string(rng: random.Random, alphabet, length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(length)))


def write_delivery_files(csv_dir, contents: list[str]) -> str:
    csv_dir.mkdir()
    for file_id, content in enumerate(contents):
        (csv_dir / f"{file_id}.csv").write_bytes(content.encode())
    return str(csv_dir)


def parse_contents(spark, *contents: str, **options):
    files = [
        {"file_id": file_id, "file_name": "f", "content": content}
        for file_id, content in enumerate(contents)
    ]
    return deliveries.parse_files(
        make_dataframe(spark, "export_files", files), **options
    )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(5)
    rows = [
        {name: random_string(rng, 'a ,"\\\r\n\t\x00é😀', 7) for name in EXPORT_SCHEMA}
        for _ in range(300)
    ]
    records_df = parse_contents(
        spark,
        to_csv_text(rows[:150]),
        to_csv_text(rows[150:], quoting=csv.QUOTE_ALL, lineterminator="\n"),
    )
    actual = collect_rows(
        records_df.filter("problem IS NULL AND NOT is_header").select(*EXPORT_SCHEMA)
    )
    assert Counter(actual) == Counter(
        tuple(value or None for value in row.values()) for row in rows
    )


def test_stray_quote_handling_matches_python_csv_module(spark):
    rng = random.Random(6)
    contents = [
        random_string(rng, ["a", ",", '"', '"', "\n", "\r\n"], 14) for _ in range(2_000)
    ]
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file int, content string"
    )
    records_df = files_df.withColumn("records", csv_text.records("content")).selectExpr(
        "file", "posexplode(records)"
    )
    actual = (
        records_df.select("file", "pos", csv_text.values("col"))
        .orderBy("file", "pos")
        .collect()
    )

    expected = [
        (file_id, position, values)
        for file_id, content in enumerate(contents)
        for position, values in enumerate(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        )
    ]
    assert actual == expected


def test_large_multiline_field_with_quotes_is_not_truncated(spark):
    text = 'say "no",\r\n' * 100_000
    assert (
        parse_contents(spark, to_csv_text([make_raw_row(reviews_text=text)]))
        .filter("NOT is_header")
        .first()
        .reviews_text
        == text
    )


def test_large_file_records_are_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    contents = [
        to_csv_text([make_raw_row(id=str(i)) for i in range(num_rows)])
        for num_rows in (400, 1)
    ]
    chunked_df = parse_contents(spark, *contents, chunk_records=7)
    assert_same_rows(chunked_df, parse_contents(spark, *contents))
    assert (
        chunked_df.filter("file_id = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 8
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_block_reads_match_whole_file_reads(spark, tmp_path, set_conf, batch_rows):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(7)
    rows = [make_raw_row(reviews_text=text) for text in awkward.TEXTS[:-1] * 6]
    long_records_csv = to_csv_text(
        [
            make_raw_row(reviews_text='""\n' * 4_000),
            make_raw_row(reviews_text="a,b\n" * 4_000),
            make_raw_row(),
        ]
    )
    fuzzed_csv = (
        to_csv_text([])
        + "".join(rng.choices(["a", ",", '"', "\n", "\r\n", "\r"], k=20_000))
        + "\n"
    )
    csv_dir = write_delivery_files(
        tmp_path / "csv",
        [*awkward.generate_csv_contents(rows), long_records_csv, fuzzed_csv],
    )

    expected = deliveries.read_csv_folder(spark, csv_dir).toArrow()
    set_conf("spark.sql.files.maxPartitionBytes", 4_096)
    set_conf("spark.sql.files.openCostInBytes", 0)
    assert_same_rows(
        deliveries.read_csv_folder(spark, csv_dir, whole_file_bytes=10), expected
    )


def test_block_and_whole_file_reads_handle_eof_identically(spark, tmp_path, set_conf):
    body = to_csv_text(
        [make_raw_row(reviews_text='a "b", c', reviews_username="ann")] * 30
    ).removesuffix("ann\r\n")
    last_fields = ["ann", "", '"ann"', '"open', "ann\r\n"]
    line_endings = ["", "\r", "\n", "\r\n", "\n\n", "\r\r\n"]
    contents = [
        bom + body + field + ending
        for bom in ("", "\ufeff")
        for field in last_fields
        for ending in line_endings
    ]
    csv_dir = write_delivery_files(
        tmp_path / "csv", [*contents, "", "\ufeff", "\r", "\n" * 20, "\ufeff\r\n"]
    )

    expected = deliveries.read_csv_folder(spark, csv_dir).toArrow()
    assert {"ann\r", "\r"} < set(expected["reviews_username"].to_pylist())
    assert expected["problem"].to_pylist().count("empty") == 4
    set_conf("spark.sql.files.maxPartitionBytes", 8_192)
    set_conf("spark.sql.files.openCostInBytes", 0)
    assert_same_rows(
        deliveries.read_csv_folder(spark, csv_dir, whole_file_bytes=0), expected
    )


def test_ingests_valid_records_and_quarantines_invalid_records_with_reason(
    spark, tmp_path
):
    contents = [
        to_csv_text([make_raw_row()]) + 'too,few\n"cut off',
        "id,name\nP1,Kettle\n",
        "",
    ]
    csv_dir = write_delivery_files(tmp_path / "csv", contents)

    assert [
        row.name
        for row in exports.ingest_csv_folder(spark, csv_dir, tmp_path / "out").collect()
    ] == ["Kettle"]
    quarantined_rows = pq.read_table(
        tmp_path / "out/landed/zone=quarantine"
    ).to_pylist()
    assert {(row["problem"], row["record"]) for row in quarantined_rows} == {
        ("wrong_field_count", "too,few"),
        ("unclosed_quote", '"cut off'),
        ("bad_header", "id,name"),
        ("bad_header", "P1,Kettle"),
        ("empty", None),
    }
    assert [
        file.read_bytes().decode() for file in sorted((tmp_path / "csv").iterdir())
    ] == contents


def test_missing_column_in_single_file_export_is_named_in_error(spark, tmp_path):
    csv_dir = write_delivery_files(
        tmp_path / "csv",
        [
            to_csv_text(
                [make_raw_row()],
                [name for name in EXPORT_SCHEMA if name != "reviews_text"],
            )
        ],
    )
    with pytest.raises(InputError, match="lacks the columns reviews.text"):
        exports.read_export(spark, csv_dir, OutputFolder(spark))


def test_missing_directory_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no files"):
        exports.ingest_csv_folder(spark, tmp_path / "nowhere")
