"""Labels, thresholds and table schemas shared by all jobs. A schema maps column names to Spark SQL types."""

from collections.abc import Mapping

Schema = Mapping[str, str]

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")

# Groups with fewer reviews are too small to compare.
MIN_REVIEWS = 30

# Maps each export column used by the jobs to its header in the source CSV files.
EXPORT_HEADERS = {
    "id": "id",
    "reviews_id": "reviews.id",
    "name": "name",
    "brand": "brand",
    "categories": "categories",
    "primary_categories": "primaryCategories",
    "reviews_date": "reviews.date",
    "reviews_rating": "reviews.rating",
    "reviews_title": "reviews.title",
    "reviews_text": "reviews.text",
    "reviews_num_helpful": "reviews.numHelpful",
    "reviews_do_recommend": "reviews.doRecommend",
    "reviews_did_purchase": "reviews.didPurchase",
    "reviews_username": "reviews.username",
}
EXPORT_SCHEMA = dict.fromkeys(EXPORT_HEADERS, "string")

EXPORT_FILE_SCHEMA = {"file_id": "bigint", "file_name": "string", "content": "string"}

LABELLED_REVIEW_SCHEMA = {
    "review_id": "string",
    "product": "string",
    "brand": "string",
    "category": "string",
    "review_date": "date",
    "rating": "double",
    "review_title": "string",
    "review_text": "string",
    "sentiment": "string",
}
SCORED_REVIEW_SCHEMA = LABELLED_REVIEW_SCHEMA | {"predicted_sentiment": "string"}
STORED_REVIEW_SCHEMA = SCORED_REVIEW_SCHEMA | {
    "rating": "decimal(2,1)",
    "created_at": "timestamp",
}
BATCH_ROW_SCHEMA = {
    "row_seq": "bigint",
    "batch_id": "bigint",
    "sent_at": "timestamp",
} | SCORED_REVIEW_SCHEMA

SUBMISSION_SCHEMA = {
    "submission_id": "bigint",
    "submitted_at": "timestamp",
    "received_at": "timestamp",
    "product": "string",
    "review_text": "string",
}

INPUT_TABLE_SCHEMAS = {
    "review_export": EXPORT_SCHEMA,
    "export_files": EXPORT_FILE_SCHEMA,
    "review_predictions": STORED_REVIEW_SCHEMA,
    "imported_store": STORED_REVIEW_SCHEMA | {"rating": "double"},
    "prediction_batches": BATCH_ROW_SCHEMA,
    "incoming_reviews": SUBMISSION_SCHEMA,
    "stop_words": {"word": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
