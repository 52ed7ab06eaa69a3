"""Streaming jobs that score newly submitted reviews with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.calendar import to_utc_date
from starsift.functions.text import is_blank
from starsift.operators import rollups, scoring
from starsift.operators.scoring import Model
from starsift.schema import LABELS
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.versions import VersionedTable, parts_of
from starsift.streaming import runtime
from starsift.workspace import run_in_parallel

ALLOWED_LATENESS_MICROS = 24 * 60 * 60 * 1_000_000

PREDICTION = {
    "submission_id": "bigint",
    "received_at": "timestamp",
    "product": "string",
    "predicted_sentiment": "string",
    "probability": "double",
}
_DAY_KEYS = {"product": "string", "submitted_day": "date"}


def start_scoring(
    submissions: DataFrame, model: Model, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Append one prediction per submission to ``predictions``, and quarantine blank submissions."""

    @runtime.on_cached_rows
    def process_batch(df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(
            df.filter(~is_blank("review_text")), "review_text"
        ).select(*PREDICTION)
        run_in_parallel(
            df.sparkSession,
            lambda: runtime.append(output, "predictions", scored_df, batch_id),
            lambda: runtime.append(
                output,
                "quarantine/blank_submissions",
                scoring.blank_submissions(df),
                batch_id,
            ),
        )

    return runtime.start(
        runtime.deduplicate_stream(submissions, "submission_id"),
        process_batch,
        output,
        "scoring",
        every,
    )


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new reviews as they arrive, deduplicated by submission ID."""
    output = OutputFolder(spark, output_dir)
    model = load_model(spark, data_dir)
    start_scoring(
        runtime.stream_table(spark, data_dir, "incoming_reviews"), model, output
    ).awaitTermination()
    return runtime.read_appended(output, "predictions", PREDICTION)


def get_daily_counts_table(spark: SparkSession, output: OutputFolder) -> VersionedTable:
    """Return the ``start_daily_counts`` table. It is partitioned by day, and only days with new data are rewritten."""
    schema = _DAY_KEYS | dict.fromkeys(rollups.COUNTS, "bigint")
    return VersionedTable(spark, output.path("daily_product_sentiment"), schema)


def start_daily_counts(
    submissions: DataFrame, model: Model, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Count the predicted labels per product and day of submission; late and undated submissions go to a side table.

    Lateness is measured against each row's own ``received_at``. With a watermark, one sender's clock running ahead
    could cause other senders' rows to be dropped. The last processed batch ID is committed with the counts, so a
    replayed micro-batch is not counted twice.
    """
    delay_micros = unix_micros("received_at") - unix_micros("submitted_at")
    reason = when(col("submitted_at").isNull(), "undated").when(
        delay_micros > ALLOWED_LATENESS_MICROS, "late"
    )

    def merge_counts(df: DataFrame, batch_id: int) -> None:
        table = get_daily_counts_table(df.sparkSession, output)
        if batch_id <= table.version.notes.get("micro_batch", -1):
            return
        counts_df = (
            model.score(df.filter("reason IS NULL"), "review_text")
            .groupBy("product", to_utc_date("submitted_at"))
            .agg(
                count("*"),
                *[count_if(col("predicted_sentiment") == label) for label in LABELS],
            )
            .toDF(*table.layout)
        )
        days = parts_of(
            df.filter("reason IS NULL"), unix_date(to_utc_date("submitted_at"))
        )
        merged_df = (
            table.read(days)
            .union(counts_df)
            .groupBy(*_DAY_KEYS)
            .agg(*[F.sum(c).alias(c) for c in rollups.COUNTS])
        )
        table.replace_parts(
            merged_df, unix_date("submitted_day"), days, micro_batch=batch_id
        )

    @runtime.on_cached_rows
    def process_batch(df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            df.sparkSession,
            lambda: merge_counts(df, batch_id),
            lambda: runtime.append(
                output,
                "uncounted_submissions",
                df.filter("reason IS NOT NULL"),
                batch_id,
            ),
        )

    deduplicated_df = runtime.deduplicate_stream(
        submissions.filter(~is_blank("review_text")), "submission_id"
    )
    return runtime.start(
        deduplicated_df.withColumn("reason", reason),
        process_batch,
        output,
        "daily_counts",
        every,
    )


def stream_daily_product_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the predicted sentiment of new reviews per product and day, allowing up to one day of lateness."""
    output = OutputFolder(spark, output_dir)
    model = load_model(spark, data_dir)
    start_daily_counts(
        runtime.stream_table(spark, data_dir, "incoming_reviews"), model, output
    ).awaitTermination()
    return get_daily_counts_table(spark, output).read()
