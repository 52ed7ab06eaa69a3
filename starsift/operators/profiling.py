"""Exact data profiling for raw exports: completeness, dates, duplicate rows and duplicate texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    get,
    length,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
)

from starsift.functions.measures import percentage
from starsift.functions.parsing import (
    filled,
    parse_boolean,
    parse_iso_date,
    parse_vote_count,
)
from starsift.functions.rows import (
    FINGERPRINT_BYTES,
    explode_rows,
    compute_once,
    fingerprint,
)
from starsift.operators.joins import lookup_join, fill_missing_keys
from starsift.workspace import materialize

# Rows that match on these columns are the same review, regardless of source.
REVIEW_CONTENT = (
    "name",
    "reviews_text",
    "reviews_title",
    "reviews_rating",
    "reviews_date",
)

OPTIONAL_COLUMNS = (
    "reviews_do_recommend",
    "reviews_did_purchase",
    "reviews_num_helpful",
)

# Texts with more rows than this are salted into buckets of up to roughly this many values per column.
ROWS_PER_SHARE = 1_000


def cast_columns_to_string(export: DataFrame) -> list[str]:
    """Return SQL expressions that cast every column to string, with column names escaped."""
    return [f"string(`{name.replace('`', '``')}`)" for name in export.columns]


def column_profile(export: DataFrame) -> DataFrame:
    """Compute the missing count, distinct count and maximum length of every column in a single scan.

    Values of ``FINGERPRINT_BYTES`` or longer are replaced by their fingerprint before the shuffle.
    """
    unpivoted = export.selectExpr(
        f"posexplode(array({', '.join(cast_columns_to_string(export))})) AS (place, value)"
    ).fillna("")
    is_short = octet_length("value") < FINGERPRINT_BYTES
    key = when(is_short, col("value").cast("binary")).otherwise(fingerprint("value"))
    missing_count = "sum(count) FILTER (WHERE length = 0)"
    column_stats = (
        unpivoted.select("place", key.alias("key"), length("value").alias("length"))
        .groupBy("place", "key", "length")
        .count()
        .groupBy("place")
        .agg(
            expr(f"{missing_count} AS missing_count"),
            percentage(missing_count, "sum(count)").alias("missing_percentage"),
            expr("count_if(length > 0) AS distinct_count"),
            expr("max(length) AS max_length"),
        )
    )
    named_stats = column_stats.withColumn(
        "column_name", get(lit(export.columns), "place")
    ).drop("place")
    return fill_missing_keys(named_stats, "column_name", export.columns)


def export_profile(export: DataFrame) -> DataFrame:
    """Summarize size, completeness, date range and duplicates in one row. Absent columns count as missing values."""
    string_exprs = cast_columns_to_string(export)
    input_cols = export.columns
    export = export.selectExpr(
        "*",
        *[
            f"string(NULL) AS {name}"
            for name in REVIEW_CONTENT
            if name not in input_cols
        ],
    )
    checked_cols = {
        "names": "name",
        "ratings": "reviews_rating",
        "dates": "reviews_date",
        "texts": "reviews_text",
    }
    derived_cols = {
        "day": parse_iso_date("reviews_date"),
        "row_key": fingerprint(*string_exprs),
        "content": fingerprint(*REVIEW_CONTENT),
    }
    missing_flags = {
        f"lacks_{field}": expr(f"coalesce({column}, '') = ''")
        for field, column in checked_cols.items()
    }
    return export.select(
        compute_once(product=filled("name"), **derived_cols, **missing_flags)
    ).selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT product) AS product_count",
        *[f"count_if(lacks_{field}) AS missing_{field}" for field in checked_cols],
        "count_if(day IS NULL AND NOT lacks_dates) AS invalid_dates",
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count(*) - count(DISTINCT row_key) AS duplicate_rows",
        "count(*) - count(DISTINCT content) AS duplicate_reviews",
    )


def _filter_non_empty_text(export: DataFrame) -> DataFrame:
    return export.filter("reviews_text != ''")


def profile_duplicate_texts(export: DataFrame) -> DataFrame:
    """Count duplicate texts across the export and within each product and rating. Only fingerprints are shuffled."""
    groupings = {
        "text": ["reviews_text"],
        "product_rating_text": ["name", "reviews_rating", "reviews_text"],
    }
    keys = [
        {"grouped_by": lit(name), "key": fingerprint(*columns)}
        for name, columns in groupings.items()
    ]
    duplicates = (
        _filter_non_empty_text(export)
        .select(explode_rows(*keys))
        .groupBy("grouped_by", "key")
        .count()
        .filter("count > 1")
    )
    totals = duplicates.groupBy("grouped_by").agg(
        expr("count(*) AS repeated_groups"),
        expr("sum(count) AS rows_in_groups"),
        expr("sum(count - 1) AS extra_rows"),
    )
    return fill_missing_keys(totals, "grouped_by", list(groupings))


def _salt_by_value(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Hash the non-empty values of each ``text_key`` into salt buckets, scaling the bucket count with ``text_rows``.

    Equal values land in the same bucket (``share``), so distinct counts can be summed across buckets. With a single
    bucket, rows are not split.
    """
    salts = {
        name: f"pmod(xxhash64({name}), ceil(text_rows / {ROWS_PER_SHARE}))"
        for name in columns
    }
    salted = rows.withColumn(
        "share", explode(array_distinct(array(*map(expr, salts.values()))))
    )
    value_exprs = [
        f"if(share = {salt} AND {name} != '', {name}, NULL) AS {name}"
        for name, salt in salts.items()
    ]
    return salted.selectExpr("text_key", "share", *value_exprs)


def find_duplicate_texts(export: DataFrame) -> DataFrame:
    """Return each duplicated text with its distinct product, rating and username counts.

    The first scan shuffles only 8-byte hashes. It filters out unique texts and identifies skewed ones that need
    salting. The final aggregation groups by fingerprint, so collisions in the 8-byte hash do not affect the result.
    """
    distinct_cols = {
        "product_count": "name",
        "rating_count": "reviews_rating",
        "user_count": "reviews_username",
    }
    columns = ["reviews_text", *distinct_cols.values()]
    hashed = _filter_non_empty_text(export).select(
        xxhash64("reviews_text").alias("text_hash"), *columns
    )
    duplicate_hashes = materialize(
        hashed.groupBy("text_hash")
        .agg(F.count("*").alias("text_rows"))
        .filter("text_rows > 1")
    )
    candidates = lookup_join(hashed, duplicate_hashes, "text_hash").withColumn(
        "text_key", fingerprint("reviews_text")
    )

    text_agg = F.max("reviews_text").alias("reviews_text")
    counts = {"row_count": F.count("reviews_text")} | {
        name: size(collect_set(c)) for name, c in distinct_cols.items()
    }
    return (
        _salt_by_value(candidates, columns)
        .groupBy("text_key", "share")
        .agg(text_agg, *[count.alias(name) for name, count in counts.items()])
        .groupBy("text_key")
        .agg(text_agg, *[F.sum(name).alias(name) for name in counts])
        .filter("row_count > 1")
        .drop("text_key")
    )


def profile_optional_metadata(reviews: DataFrame) -> DataFrame:
    """Compute the non-null count and mean of the sparse ``OPTIONAL_COLUMNS`` per sentiment, after parsing."""
    recommend, purchase, helpful = OPTIONAL_COLUMNS
    parsed_cols = {
        "recommend": parse_boolean(recommend),
        "purchase": parse_boolean(purchase),
        "helpful": parse_vote_count(helpful),
    }
    return (
        reviews.withColumns(parsed_cols)
        .groupBy("sentiment")
        .agg(
            expr("count(*) AS review_count"),
            expr("count(recommend) AS recommend_known"),
            expr("avg(int(recommend)) AS recommend_share"),
            expr("count(purchase) AS purchase_known"),
            expr("avg(int(purchase)) AS purchase_share"),
            expr("count(helpful) AS helpful_known"),
            expr("avg(helpful) AS average_helpful"),
        )
    )
