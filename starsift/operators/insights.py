"""Business insights from the review store: findings, the Markdown report and dashboard panels."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    format_number,
    format_string,
    lit,
    posexplode,
    printf,
    split,
)

from starsift.functions.measures import direction, percentage, format_two_decimals
from starsift.functions.rows import explode_rows
from starsift.operators import rollups
from starsift.operators.ranking import (
    with_global_row_number,
    row_number,
    top_n_per_group,
)
from starsift.operators.terms import complaint_terms
from starsift.schema import LABELS, MIN_REVIEWS
from starsift.workspace import run_in_parallel, materialize

ROLLUP_KEYS = {
    "category": ["category"],
    "brand": ["brand"],
    "product": ["product", "brand", "category"],
}
MAX_CHART_CATEGORIES = 12
MAX_CHART_TERMS = 15
MAX_FINDING_TERMS = 10

# The worst or best group is the one with the highest value of the corresponding metric.
_RANKING_METRICS = {"worst": "negative_percentage", "best": "positive_percentage"}


@dataclass(frozen=True)
class Overview:
    """Aggregates shared by the reports and the dashboard. Using them does not rescan the store."""

    totals: DataFrame
    groups: dict[str, DataFrame]
    months: DataFrame
    terms: DataFrame

    @classmethod
    def of_tallies(
        cls,
        by_product: DataFrame,
        by_month: DataFrame,
        terms: DataFrame,
        min_reviews: int,
    ) -> "Overview":
        """Build an overview from product-level and month-level (or finer) aggregates and the top terms."""
        groups = {
            name: rollups.rollup(by_product, keys, min_reviews)
            for name, keys in ROLLUP_KEYS.items()
        }
        return cls(
            rollups.aggregate_measures(by_month),
            groups,
            rollups.monthly_rollup(by_month, min_reviews),
            terms,
        )


def build_overview(
    reviews: DataFrame, stop_words: Iterable[str], min_reviews: int = MIN_REVIEWS
) -> Overview:
    """Aggregate the store in two column-pruned scans: one for complaint terms, one for product and monthly totals."""
    spark = reviews.sparkSession
    terms, agg_df = run_in_parallel(
        spark,
        lambda: materialize(complaint_terms(reviews, stop_words)),
        lambda: materialize(
            rollups.aggregate_by_group_and_month(reviews, *ROLLUP_KEYS["product"])
        ),
    )
    overview = Overview.of_tallies(
        agg_df.filter("NOT is_month"), agg_df.filter("is_month"), terms, min_reviews
    )
    # Both are reused by several tables, so materialize them to avoid rescanning the product rows.
    totals, months = run_in_parallel(
        spark,
        lambda: materialize(overview.totals),
        lambda: materialize(overview.months),
    )
    return replace(overview, totals=totals, months=months)


def _build_finding(
    name: str,
    subject: Column | str = "string(NULL)",
    count: str = "bigint(NULL)",
    share: Column | str = "double(NULL)",
) -> dict[str, Column | str]:
    return {
        "finding": name,
        "subject": subject,
        "item_count": count,
        "percentage": share,
    }


def _build_label_findings(totals: DataFrame) -> DataFrame:
    label_findings = [
        _build_finding(
            f"'{label.lower()}'", count=count, share=percentage(count, "review_count")
        )
        for label, count in zip(LABELS, rollups.LABEL_COUNTS)
    ]
    return totals.select(
        explode_rows(_build_finding("'total'", count="review_count"), *label_findings)
    )


def _build_best_worst_findings(
    overview: Overview, dimension: str, *rankings: str
) -> DataFrame:
    """Return the top group for each requested ranking in ``_RANKING_METRICS``. Ties are broken by smallest key."""
    keys = ", ".join(ROLLUP_KEYS[dimension])
    top_groups = overview.groups[dimension].selectExpr(
        *[
            f"min(struct(-{_RANKING_METRICS[r]}, {keys}, review_count, {_RANKING_METRICS[r]} AS share)) AS {r}"
            for r in rankings
        ]
    )
    rows = [
        _build_finding(
            f"'{r}_{dimension}'", f"{r}.{dimension}", f"{r}.review_count", f"{r}.share"
        )
        for r in rankings
    ]
    return top_groups.dropna().select(explode_rows(*rows))


def _build_trend_findings(months: DataFrame) -> DataFrame:
    month_struct = (
        "struct(review_month AS name, review_count, negative_percentage AS share)"
    )
    endpoints = months.filter("review_month IS NOT NULL").selectExpr(
        f"min({month_struct}) AS first_month", f"max({month_struct}) AS last_month"
    )
    rows = [
        _build_finding(f"'{c}'", f"{c}.name", f"{c}.review_count", f"{c}.share")
        for c in endpoints.columns
    ]
    change = "last_month.share - first_month.share"
    return endpoints.dropna().select(
        explode_rows(*rows, _build_finding("'trend'", direction(change), share=change))
    )


def _build_term_findings(terms: DataFrame) -> DataFrame:
    top_terms = terms.filter(f"term_rank <= {MAX_FINDING_TERMS}")
    return top_terms.select(
        explode_rows(_build_finding("'term_' || term_rank", "term", "occurrences"))
    )


def build_findings(overview: Overview) -> DataFrame:
    """Return one row per finding, up to 22. Findings with no large enough group or no term are omitted."""
    finding_dfs = [
        _build_label_findings(overview.totals),
        _build_best_worst_findings(overview, "category", "worst", "best"),
        _build_best_worst_findings(overview, "brand", "worst"),
        _build_best_worst_findings(overview, "product", "worst", "best"),
        _build_trend_findings(overview.months),
        _build_term_findings(overview.terms),
    ]
    return reduce(DataFrame.union, finding_dfs)


def _build_finding_templates(min_reviews: int) -> dict[str, str]:
    """Return each finding's Markdown template, in report order. A section's first finding includes its heading.

    ``%1$s`` is the subject, ``%2$s`` the count and ``%3$s`` the absolute value of the percentage.
    """
    most_negative = "- Most negative: %1$s, with %3$s%% negative among %2$s reviews"
    most_positive = "- Most positive: %1$s, with %3$s%% positive among %2$s reviews"
    return {
        "total": (
            "# Review insights\n\n"
            f"Categories, brands, products and months are compared if they have {min_reviews} reviews or more.\n\n"
            "## Sentiment\n- All reviews: %2$s"
        ),
        **{label.lower(): f"- {label}: %2$s (%3$s%%)" for label in LABELS},
        "worst_category": f"\n## Categories\n{most_negative}",
        "best_category": most_positive,
        "worst_brand": f"\n## Brands\n{most_negative}",
        "worst_product": f"\n## Products\n{most_negative}",
        "best_product": most_positive,
        "first_month": "\n## Trend\n- First month: %1$s, with %3$s%% negative among %2$s reviews",
        "last_month": "- Last month: %1$s, with %3$s%% negative among %2$s reviews",
        "trend": "- Between the two, the negative share %1$s (%3$s points); this says nothing about the cause",
        "term_1": "\n## Complaint terms\nWhat negative reviews say most often; it need not be why.\n\n1. %1$s (%2$s)",
        **{
            f"term_{rank}": f"{rank}. %1$s (%2$s)"
            for rank in range(2, MAX_FINDING_TERMS + 1)
        },
    }


def render_report_lines(
    findings: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Render the output of ``build_findings`` as numbered Markdown lines. Sections without findings are omitted."""
    templates = _build_finding_templates(min_reviews)
    position = array_position(lit(list(templates)), col("finding")).cast("int")
    text = printf(
        element_at(lit(list(templates.values())), position),
        expr(
            r"coalesce(nullif(trim(regexp_replace(subject, r'\s+', ' ')), ''), '(not given)')"
        ),
        format_number("item_count", 0),
        format_number(F.abs("percentage"), 2),
    )
    lines = findings.select(
        position.alias("place"), posexplode(split(text, "\n")).alias("part", "line")
    )
    return lines.select(row_number([], ["place", "part"]).alias("line_no"), "line")


def build_chart_series(overview: Overview) -> dict[str, DataFrame]:
    """Return the data for each chart in the report."""
    return {
        "overall_sentiment": rollups.label_overview(overview.totals).select(
            "sentiment", "review_count"
        ),
        "category_negative_share": (
            overview.groups["category"]
            .limit(MAX_CHART_CATEGORIES)
            .select("category", "negative_percentage")
        ),
        "sentiment_trend": overview.months.select("review_month", *rollups.PERCENTAGES),
        "negative_terms": overview.terms.filter(
            f"term_rank <= {MAX_CHART_TERMS}"
        ).select("term", "occurrences"),
    }


def panels(overview: Overview) -> dict[str, DataFrame]:
    """Return a DataFrame for each dashboard panel. The ``place`` column gives the row order."""

    def get_top_groups(dimension: str, limit: int) -> DataFrame:
        order_by = rollups.rollup_sort_order(*ROLLUP_KEYS[dimension])
        return top_n_per_group(overview.groups[dimension], [], order_by, limit, "place")

    return {
        "overall": rollups.with_ratios(overview.totals).selectExpr(
            *rollups.COUNTS, *rollups.PERCENTAGES, "1 AS place"
        ),
        "category": get_top_groups("category", MAX_CHART_CATEGORIES),
        "brand": with_global_row_number(
            overview.groups["brand"], rollups.rollup_sort_order("brand"), "place"
        ),
        "month": overview.months.withColumn("place", row_number([], ["review_month"])),
        "product": get_top_groups("product", 1),
        "term": overview.terms.filter(
            f"term_rank <= {MAX_CHART_TERMS}"
        ).withColumnRenamed("term_rank", "place"),
    }


def union_panels(panel_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the output of ``panels`` into one DataFrame with a common schema."""
    caption_exprs = {"overall": "string(NULL)", "month": "review_month"}

    def to_common_schema(panel: str, df: DataFrame) -> DataFrame:
        count, pct_cols = (
            ("occurrences", ())
            if panel == "term"
            else ("review_count", rollups.PERCENTAGES)
        )
        caption = caption_exprs.get(panel, panel)
        return df.selectExpr(
            f"'{panel}' AS panel",
            "int(place) AS place",
            f"{caption} AS caption",
            f"{count} AS item_count",
            *pct_cols,
        )

    aligned_dfs = [to_common_schema(panel, df) for panel, df in panel_dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def build_captions(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Build a caption for each group comparison panel. Panels where no group reaches ``min_reviews`` are omitted."""

    def build_caption(panel: str, keys: list[str]) -> DataFrame:
        name = expr(f"coalesce(nullif({panel}, ''), '(not given)')")
        share = format_two_decimals("negative_percentage")
        caption = format_string("%s has the largest negative share: %s%%.", name, share)
        top_group = rollups.rollup(reviews, keys, min_reviews).limit(1)
        return top_group.select(lit(panel).alias("panel"), caption.alias("caption"))

    return reduce(
        DataFrame.union,
        [build_caption(panel, keys) for panel, keys in ROLLUP_KEYS.items()],
    )


def with_display_headers(df: DataFrame) -> DataFrame:
    """Rename columns for display, e.g. ``negative_percentage`` to 'Negative %'."""
    return df.toDF(
        *[
            name.replace("_percentage", " %").replace("_", " ").capitalize()
            for name in df.columns
        ]
    )
