"""Ingest CSV export deliveries: validate headers and records, then write them to the landing tables.

Readers return one row per record, including the header. ``problem`` gives the reason a record cannot be loaded:
'empty' or 'bad_header' for file-level errors, and 'unclosed_quote' or 'wrong_field_count' for record-level errors.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, size, when

from starsift.errors import InputError
from starsift.functions import csv_text
from starsift.functions.rows import compute_once
from starsift.operators.joins import lookup_join
from starsift.schema import EXPORT_SCHEMA, EXPORT_HEADERS
from starsift.sources.files import FileSystemClient, literal
from starsift.sources.large_csv import assemble_records
from starsift.sources.outputs import OutputFolder
from starsift.workspace import materialize

ACCEPTED = "accepted"

# Files above this size are split across tasks. Files stored as table rows are parallelized in chunks of records.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
RECORDS_PER_CHUNK = 2_000

QUARANTINE_COLUMNS = ("file_id", "file_name", "problem", "missing_columns", "record")

# For files read from a folder, the id combines the modification time and a path hash, so newer files get higher ids.
_FILE_ID_TEMPLATE = "{modified} * 1000000 + pmod(xxhash64({name}), 1000000) AS file_id"
_FILE_METADATA_EXPRS = (
    _FILE_ID_TEMPLATE.format(
        modified="unix_millis(_metadata.file_modification_time)",
        name="_metadata.file_path",
    ),
    "_metadata.file_path AS file_name",
)


def _with_header_metadata(files_df: DataFrame, header_expr: str) -> DataFrame:
    """Parse each file's header and add its status, missing columns, field count and required column indices."""
    required_headers = tuple(EXPORT_HEADERS.values())
    missing_expr = f"array_except(sort_array(array{required_headers}), names)"
    has_required_once = f"size({missing_expr}) = 0 AND size(filter(names, name -> name IN {required_headers})) = {len(required_headers)}"
    status_expr = f"""
        CASE WHEN names IS NULL THEN 'empty' WHEN {has_required_once} AND NOT is_cut THEN '{ACCEPTED}' ELSE 'bad_header' END
    """
    parsed_header = compute_once(
        names=csv_text.values(header_expr),
        is_cut=csv_text.has_unclosed_quote(header_expr),
    )
    header_metadata = compute_once(
        file_status=expr(status_expr),
        missing_columns=expr(f"array_join({missing_expr}, ',')"),
        width=size("names"),
        places=expr(
            f"transform(array{required_headers}, name -> int(array_position(names, name)) - 1)"
        ),
    )
    return (
        files_df.select("*", parsed_header)
        .select("*", header_metadata)
        .drop("names", "is_cut")
    )


def _validate_records(records_df: DataFrame) -> DataFrame:
    """Validate records against their header metadata, populating either ``problem`` or the export columns."""
    problem = (
        when(col("file_status") != ACCEPTED, col("file_status"))
        .when(
            csv_text.has_unclosed_quote("try_element_at(fields, -1)"), "unclosed_quote"
        )
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    export_exprs = [
        f"nullif(used[{index}], '') AS {name}"
        for index, name in enumerate(EXPORT_SCHEMA)
    ]
    return (
        records_df.select("*", compute_once(fields=csv_text.fields("record")))
        .withColumn("problem", problem)
        .withColumn(
            "used", when(isnull("problem"), csv_text.get_values_at("fields", "places"))
        )
        .selectExpr(*QUARANTINE_COLUMNS, "file_status", "is_header", *export_exprs)
    )


def _split_into_records(files_df: DataFrame) -> DataFrame:
    split_df = files_df.select(
        "file_id", "file_name", compute_once(records=csv_text.records("content"))
    )
    return _with_header_metadata(split_df, "get(records, 0)")


def _explode_records(
    record_arrays_df: DataFrame, is_first_chunk_expr: str = "true"
) -> DataFrame:
    exploded_df = record_arrays_df.selectExpr(
        "*", "posexplode_outer(records) AS (record_no, record)"
    ).drop("records")
    return exploded_df.selectExpr(
        "*", f"{is_first_chunk_expr} AND coalesce(record_no, 0) = 0 AS is_header"
    )


def parse_files(
    files_df: DataFrame, chunk_records: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Parse records in a single scan of a DataFrame that holds one file's full ``content`` per row.

    The task that reads a file only splits it into chunks of records. Field parsing is then distributed across tasks.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if 2 * files_df.rdd.getNumPartitions() <= parallelism:
        files_df = files_df.repartition(parallelism, "file_id")
    chunk_starts_expr = f"sequence(1, greatest(size(records), 1), {chunk_records:d})"
    chunks_expr = f"posexplode(transform({chunk_starts_expr}, first -> slice(records, first, {chunk_records:d}))) AS (chunk_no, chunk)"
    chunked_df = (
        _split_into_records(files_df)
        .selectExpr("*", chunks_expr)
        .drop("records")
        .withColumnRenamed("chunk", "records")
    )
    return _validate_records(
        _explode_records(chunked_df.repartition("file_id", "chunk_no"), "chunk_no = 0")
    )


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files at a path with empty ``content``. Spark lists these files but yields no rows."""
    files_df = spark.read.format("binaryFile").load(path)
    listed_df = spark.createDataFrame(
        pa.table({"name": pa.array(files_df.inputFiles(), pa.string())})
    )
    skipped_df = listed_df.selectExpr("replace(name, ':///', ':/')").subtract(
        files_df.select("_metadata.file_path")
    )
    file_names = [name for (name,) in skipped_df.collect()]
    fs = FileSystemClient(spark)
    modification_times = pa.array(
        [fs.modified(unquote(name)) for name in file_names], pa.int64()
    )
    empty_files_df = spark.createDataFrame(
        pa.table(
            {
                "file_name": pa.array(file_names, pa.string()),
                "modified": modification_times,
            }
        )
    )
    return empty_files_df.selectExpr(
        _FILE_ID_TEMPLATE.format(modified="modified", name="file_name"),
        "file_name",
        "'' AS content",
    )


def read_csv_folder(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a CSV file or all files in a folder. File size affects the read strategy, not the result."""
    if not FileSystemClient(spark).any_match(path):
        raise InputError(f"There are no files at {path}.")
    empty_files_df = _validate_records(
        _explode_records(_split_into_records(empty_files(spark, str(path))))
    )
    return _read_csv(spark, [str(path)], whole_file_bytes).unionByName(empty_files_df)


def read_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read records like ``read_csv_folder``, but from exact file paths. Zero-byte files are not supported."""
    return _read_csv(spark, [literal(path) for path in paths], MAX_WHOLE_FILE_BYTES)


def _read_csv(
    spark: SparkSession, patterns: list[str], whole_file_bytes: int
) -> DataFrame:
    # A file containing only a 3-byte BOM must be read whole, because the line reader would yield no rows.
    is_small = col("_metadata.file_size") <= max(whole_file_bytes, 3)
    small_files_df = spark.read.text(patterns, wholetext=True).filter(is_small)
    records_df = _validate_records(
        _explode_records(
            _split_into_records(
                small_files_df.selectExpr(*_FILE_METADATA_EXPRS, "value AS content")
            )
        )
    )

    large_files_df = spark.read.text(patterns, lineSep="\n").filter(~is_small)
    if large_files_df.isEmpty():
        return records_df
    position_exprs = (
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
    )
    lines_df = large_files_df.selectExpr(
        *_FILE_METADATA_EXPRS, "_metadata.file_size", *position_exprs, "value AS text"
    )
    return records_df.unionByName(_parse_lines(lines_df))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    records_df, headers_df = assemble_records(lines_df)
    header_metadata_df = (
        _with_header_metadata(headers_df, "record")
        .withColumnRenamed("position", "header")
        .drop("file_id", "record")
    )
    enriched_df = lookup_join(records_df, materialize(header_metadata_df), "file_name")
    return _validate_records(
        enriched_df.selectExpr("*", "position <=> header AS is_header")
    )


def audit_files(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, missing required columns, and valid and malformed record counts."""
    is_data_record = f"file_status = '{ACCEPTED}' AND NOT is_header"
    return records_df.groupBy(
        "file_id", "file_name", "file_status", "missing_columns"
    ).agg(
        expr(f"count_if({is_data_record} AND problem IS NULL) AS good_records"),
        expr(
            f"count_if({is_data_record} AND problem IS NOT NULL) AS malformed_records"
        ),
    )


def write_landing_tables(
    records_df: DataFrame, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Write and return the raw and quarantine tables. A single write ensures the files are parsed only once.

    ``landed/zone=raw`` holds the export columns of valid records from accepted files. ``landed/zone=quarantine``
    holds malformed records and all records from rejected files, unmodified and tagged with their ``problem``.
    """
    routed_df = records_df.filter(
        f"NOT (is_header AND file_status = '{ACCEPTED}')"
    ).selectExpr(
        "file_id",
        *EXPORT_SCHEMA,
        *[
            f"if(problem IS NULL, NULL, {name}) AS {name}"
            for name in QUARANTINE_COLUMNS
            if name != "file_id"
        ],
        "if(problem IS NULL, 'raw', 'quarantine') AS zone",
    )
    landed_df = output.table("landed", routed_df, partition_by="zone")
    raw_df, quarantine_df = (
        landed_df.filter(col("zone") == zone) for zone in ("raw", "quarantine")
    )
    return raw_df.select("file_id", *EXPORT_SCHEMA), quarantine_df.select(
        *QUARANTINE_COLUMNS
    )
