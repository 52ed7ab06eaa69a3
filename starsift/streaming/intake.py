"""Streaming review ingestion: clean raw rows, and upsert delivered files or scored rows into the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.rows import compute_once
from starsift.functions.text import TITLE_AND_TEXT
from starsift.operators import cleaning, store_rules, upserts
from starsift.operators.scoring import Model
from starsift.operators.store_rules import TEXT_LIMITS
from starsift.plans.loads import open_working_store
from starsift.schema import LABELLED_REVIEW_SCHEMA, SCORED_REVIEW_SCHEMA
from starsift.sources import deliveries
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.store import ReviewStore
from starsift.streaming import runtime
from starsift.workspace import cached, run_in_parallel

FILES_PER_MICRO_BATCH = 10_000

# Called with the store after each micro-batch is committed, and again if the micro-batch is replayed.
AfterWriteCallback = Callable[[ReviewStore], None]

_LISTED_FILE = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def start_cleaning(
    export: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid raw rows and append them to ``cleaned_reviews``."""
    keyed_df = cleaning.get_valid_rows(export).select(
        *LABELLED_REVIEW_SCHEMA, compute_once(row_key="row_key")
    )
    reviews_df = runtime.deduplicate_stream(keyed_df, "row_key")
    return runtime.start_appending(
        reviews_df.drop("row_key"), output, "cleaned_reviews", every
    )


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, label and deduplicate raw reviews as they arrive."""
    output = OutputFolder(spark, output_dir)
    start_cleaning(
        runtime.stream_table(spark, data_dir, "review_export"), output
    ).awaitTermination()
    return runtime.read_appended(output, "cleaned_reviews", LABELLED_REVIEW_SCHEMA)


def _read_file_records(files_df: DataFrame) -> DataFrame:
    """Parse inline file contents if present. Otherwise read by path, so large files can be split across tasks."""
    if "content" in files_df.columns:
        return deliveries.parse_files(files_df)
    return deliveries.read_csv_files(
        files_df.sparkSession, [row.path for row in files_df.collect()]
    )


def start_folder_loading(
    input_dir: str,
    model: Model,
    store: str,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_file_loading`` on the files delivered to ``input_dir``.

    A zero-byte file triggers a micro-batch but yields no row, so every micro-batch rebuilds the ``empty_files`` table.
    """
    reader = runtime.file_source(output.spark, _LISTED_FILE).option(
        "maxFilesPerTrigger", FILES_PER_MICRO_BATCH
    )
    files_df = reader.format("binaryFile").load(str(input_dir)).select("path")

    def quarantine_empty_files(_: ReviewStore) -> None:
        empty_files_df = deliveries.parse_files(
            deliveries.empty_files(output.spark, str(input_dir))
        )
        output.table(
            "quarantine/empty_files",
            empty_files_df.select(*deliveries.QUARANTINE_COLUMNS),
        )

    return start_file_loading(
        files_df, model, store, output, every, quarantine_empty_files
    )


def start_file_loading(
    files_df: DataFrame,
    model: Model,
    store: str,
    output: OutputFolder,
    every: str | None = None,
    after_write: AfterWriteCallback = lambda store: None,
) -> StreamingQuery:
    """Parse, clean, score and upsert delivered CSV files. A late file never overwrites the rows of a newer one.

    ``files_df`` is a stream of either the ``export_files`` table or the ``path`` of each file.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        landing = OutputFolder(spark, output.path(f"deliveries/micro_batch={batch_id}"))
        raw_df, _ = deliveries.write_landing_tables(
            _read_file_records(batch_df), landing
        )
        with cached(
            cleaning.get_valid_rows(raw_df).select(*LABELLED_REVIEW_SCHEMA, "file_id")
        ) as reviews_df:
            scored = model.score(
                store_rules.filter_valid_rows(reviews_df, TEXT_LIMITS), TITLE_AND_TEXT
            )
            rejected_df = store_rules.refused(reviews_df, TEXT_LIMITS)
            run_in_parallel(
                spark,
                lambda: upserts.upsert_reviews(ReviewStore(spark, store), scored),
                lambda: runtime.append(
                    output, "quarantine/refused_reviews", rejected_df, batch_id
                ),
            )
        after_write(ReviewStore(spark, store))

    return runtime.start(files_df, process_batch, output, "file_loading", every)


def stream_files_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each CSV export with the saved model as it arrives, and load it into a copy of the store."""
    output = OutputFolder(spark, output_dir)
    model = load_model(spark, data_dir)
    store = open_working_store(data_dir, output).ensure_written().path
    start_file_loading(
        runtime.stream_table(spark, data_dir, "export_files"), model, store, output
    ).awaitTermination()
    return ReviewStore(spark, store).read().select(*SCORED_REVIEW_SCHEMA, "file_id")


def start_upserting(
    scored: DataFrame,
    store: str,
    output: OutputFolder,
    every: str | None = None,
    after_write: AfterWriteCallback = lambda store: None,
) -> StreamingQuery:
    """Upsert scored rows regardless of their write batch or arrival order, and quarantine rows that fail validation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        run_in_parallel(
            spark,
            lambda: upserts.upsert_batch_rows(
                ReviewStore(spark, store), store_rules.filter_valid_rows(batch_df)
            ),
            lambda: runtime.append(
                output,
                "quarantine/refused_batch_rows",
                store_rules.refused(batch_df),
                batch_id,
            ),
        )
        after_write(ReviewStore(spark, store))

    return runtime.start(scored, process_batch, output, "upserting", every)


def stream_upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of scored rows, which may arrive out of order, into a copy of the store."""
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output).ensure_written().path
    start_upserting(
        runtime.stream_table(spark, data_dir, "prediction_batches"), store, output
    ).awaitTermination()
    return ReviewStore(spark, store).reviews()
