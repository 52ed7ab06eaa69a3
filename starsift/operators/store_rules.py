"""Validation rules for stored rows. Parquet does not enforce these constraints, so every load checks them first."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from starsift.operators.joins import disable_broadcast, fill_missing_keys
from starsift.schema import LABELS

# Maps each rule name to a SQL condition that is true when the rule is violated.
Rules = Mapping[str, str]

# The store's non-nullable columns, and its length limits in characters and in UTF-8 bytes.
REQUIRED_COLUMNS = ("review_id", "product", "rating", "review_text", "sentiment")
MAX_ID_CHARACTERS = 64
MAX_CHARACTERS = {"product": 500, "brand": 100, "category": 200}
MAX_BYTES = {"review_title": 65_535, "review_text": 65_535}

# The only rules that a cleaned review can violate.
TEXT_LIMITS = {
    **{
        f"{name}_length": f"length({name}) > {limit}"
        for name, limit in MAX_CHARACTERS.items()
    },
    **{
        f"{name}_length": f"octet_length({name}) > {limit}"
        for name, limit in MAX_BYTES.items()
    },
}

RULES = {
    **{f"{name}_null": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
    "review_id_length": f"length(review_id) > {MAX_ID_CHARACTERS}",
    **TEXT_LIMITS,
    # 9.95 would round to 10.0, which overflows the stored type.
    "rating_range": "isnan(rating) OR abs(rating) >= 9.95D",
    **{
        f"{name}_domain": f"{name} NOT IN {LABELS}"
        for name in ("sentiment", "predicted_sentiment")
    },
}

# In a batch this is only a warning, since the later row overwrites the earlier.
DUPLICATE_KEY = "duplicate_key"


def _violated_rules(rules: Rules) -> Column:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return expr(f"array_compact(array({case_exprs}))")


def violates_any_rule(rules: Rules = RULES) -> Column:
    """Return a predicate that is true for rows violating at least one rule."""
    return expr(f"({' OR '.join(rules.values())}) IS TRUE")


def filter_valid_rows(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return df.filter(~violates_any_rule(rules))


def refused(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that fail validation, with the violated rule names in ``broken_rules``."""
    return df.filter(violates_any_rule(rules)).withColumn(
        "broken_rules", _violated_rules(rules)
    )


def offending_rows(batches: DataFrame) -> DataFrame:
    """Return rows that violate a rule or duplicate an id within their write batch, with their ``broken_rules``.

    First occurrences are joined on the unique ``row_seq``, so a heavily duplicated id cannot skew the join.
    """
    first_rows = batches.groupBy("batch_id", "review_id").agg(
        F.min("row_seq").alias("row_seq")
    )
    flagged = batches.join(
        disable_broadcast(first_rows.selectExpr("row_seq", "true AS is_first")),
        "row_seq",
        "left",
    )
    return refused(
        flagged, RULES | {DUPLICATE_KEY: "review_id IS NOT NULL AND is_first IS NULL"}
    ).drop("is_first")


def count_rule_violations(violations: DataFrame) -> DataFrame:
    """Count the violating rows and affected batches for every rule, given the output of ``offending_rows``."""
    counts = (
        violations.selectExpr("explode(broken_rules) AS rule_name", "batch_id")
        .groupBy("rule_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("batch_id").alias("batch_count"),
        )
    )
    return fill_missing_keys(counts, "rule_name", [*RULES, DUPLICATE_KEY])


def audit(reviews: DataFrame) -> DataFrame:
    """Count violations of every rule across a table. Each occurrence of an id after the first is a duplicate."""
    violation_counts = reviews.selectExpr(
        *[f"count_if({condition}) AS {name}" for name, condition in RULES.items()]
    )
    duplicate_counts = reviews.selectExpr(
        f"'{DUPLICATE_KEY}'", "count(review_id) - count(DISTINCT review_id)"
    )
    return violation_counts.unpivot([], list(RULES), "rule_name", "row_count").union(
        duplicate_counts
    )
