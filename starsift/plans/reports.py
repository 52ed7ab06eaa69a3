"""Reporting jobs that build the insight report, the dashboard and the product pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import insights, products, rollups, terms
from starsift.schema import MIN_REVIEWS
from starsift.sources import tables
from starsift.sources.files import join
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import open_parquet
from starsift.sources.store import read_store
from starsift.workspace import run_in_parallel, materialize

REPORT_FILE = "business_insights.md"
PAGE_TABLES = ("pages", "recent_reviews", "terms")


def _build_overview(
    spark: SparkSession, data_dir: str, min_reviews: int
) -> insights.Overview:
    return insights.build_overview(
        tables.read_stored_reviews(spark, data_dir),
        tables.stop_words(spark, data_dir),
        min_reviews,
    )


def analyse_store(
    spark: SparkSession,
    store: str,
    stop_words: list[str],
    report_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Write the rollups, complaint terms, chart series and Markdown report for a store, and return the findings."""
    output = OutputFolder(spark, report_dir)
    overview = insights.build_overview(
        read_store(spark, store), stop_words, min_reviews
    )

    def write_tables() -> None:
        overall = rollups.label_overview(overview.totals)
        results = {
            "overall": overall,
            **overview.groups,
            "monthly": overview.months,
            "negative_terms": overview.terms,
        }
        output.csv_set(
            results
            | {
                f"charts/{name}": df
                for name, df in insights.build_chart_series(overview).items()
            }
        )

    def write_report() -> DataFrame:
        findings = materialize(insights.build_findings(overview))
        lines = sorted(insights.render_report_lines(findings, min_reviews).collect())
        output.text(REPORT_FILE, "".join(f"{row.line}\n" for row in lines))
        return findings

    findings, _ = run_in_parallel(spark, write_report, write_tables)
    return findings


def business_insights_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Run the analytics over the review store: write rollups, terms and a report, and return one row per finding."""
    store = tables.table_path(data_dir, tables.STORE_TABLE)
    return analyse_store(
        spark, store, tables.stop_words(spark, data_dir), output_dir, min_reviews
    )


def insight_report_text(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Render the findings as numbered lines of the Markdown report."""
    return insights.render_report_lines(
        insights.build_findings(_build_overview(spark, data_dir, min_reviews)),
        min_reviews,
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Write one table per business dashboard panel, and return the union of all panels."""
    output = OutputFolder(spark, output_dir)
    panels = insights.panels(_build_overview(spark, data_dir, min_reviews))
    panel_dfs = run_in_parallel(
        spark,
        *[partial(output.table, f"panels/{name}", df) for name, df in panels.items()],
    )
    return insights.union_panels(dict(zip(panels, panel_dfs)))


def dashboard_captions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Build a caption for each group comparison panel, and write the brand table with display headers."""
    counts = materialize(
        rollups.aggregate_measures(
            tables.read_stored_reviews(spark, data_dir), "product", "brand", "category"
        )
    )
    brands = rollups.rollup(counts, ["brand"], min_reviews)
    display_df = insights.with_display_headers(
        brands.select("brand", "negative_percentage", "positive_percentage")
    )
    OutputFolder(spark, output_dir).csv("brand_comparison", display_df)
    return insights.build_captions(counts, min_reviews)


def product_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an analysis page for each product: description, sentiment summary, complaint terms and recent reviews.

    The tables are sorted by product, so a ``read_product_page`` lookup reads a single row group per table.
    """
    output = OutputFolder(spark, output_dir)
    reviews = tables.read_stored_reviews(spark, data_dir)

    def write_terms() -> DataFrame:
        top_terms = terms.complaint_terms(
            reviews,
            tables.stop_words(spark, data_dir),
            terms.TERMS_PER_GROUP,
            ["product"],
        )
        return output.table("terms", top_terms.orderBy("product", "term_rank"))

    def write_recent_reviews() -> DataFrame:
        recent_df = products.recent_reviews(reviews)
        return output.table(
            "recent_reviews", recent_df.orderBy("product", "sentiment", "recency_rank")
        )

    def aggregate_and_write_products() -> DataFrame:
        counts = materialize(
            rollups.aggregate_measures(reviews, "product", "brand", "category")
        )
        output.table("product_list", products.names(counts))
        return counts

    pages = products.pages(
        *run_in_parallel(
            spark, aggregate_and_write_products, write_terms, write_recent_reviews
        )
    )
    return output.table("pages", pages.orderBy("product"))


def read_product_page(
    spark: SparkSession, pages_dir: str, product: str
) -> dict[str, DataFrame]:
    """Read one product's rows from each of the ``PAGE_TABLES`` written by ``product_pages``."""
    return {
        name: products.filter_by_product(
            open_parquet(spark, join(pages_dir, name)), product
        )
        for name in PAGE_TABLES
    }


def _read_product_reviews(
    spark: SparkSession, data_dir: str, product: str | None
) -> DataFrame:
    reviews = tables.read_stored_reviews(spark, data_dir)
    return products.filter_by_product(
        reviews,
        products.get_most_reviewed_product(reviews) if product is None else product,
    )


def build_product_page(reviews: DataFrame, stop_words: list[str]) -> DataFrame:
    """Build a page from one product's reviews without shuffling them all into a single partition."""
    counts = materialize(
        rollups.aggregate_measures(reviews, "product", "brand", "category")
    )
    top_terms = terms.complaint_terms(reviews, stop_words, terms.TERMS_PER_GROUP)
    return products.build_page_rows(counts, top_terms, products.recent_reviews(reviews))


def live_product_page(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> DataFrame:
    """Build one product's page from the current store contents. Defaults to the most reviewed product."""
    return build_product_page(
        _read_product_reviews(spark, data_dir, product),
        tables.stop_words(spark, data_dir),
    )


def product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted names of stored products for selection, reading only the product column."""
    return products.names(tables.read_stored_reviews(spark, data_dir))


def product_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored product with its brands and categories."""
    return products.build_product_directory(
        tables.read_stored_reviews(spark, data_dir)
    ).orderBy("product")


def recent_reviews(
    spark: SparkSession, data_dir: str, limit: int = products.RECENT_PER_SENTIMENT
) -> DataFrame:
    """Return the latest reviews for each product and sentiment."""
    return products.recent_reviews(tables.read_stored_reviews(spark, data_dir), limit)


def negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all negative review texts, for drilling down into the complaint terms."""
    return products.get_negative_reviews(tables.read_stored_reviews(spark, data_dir))


def product_negative_reviews(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> DataFrame:
    """Return all negative review texts for one product. Defaults to the most reviewed product."""
    return products.get_negative_reviews(
        _read_product_reviews(spark, data_dir, product)
    )
