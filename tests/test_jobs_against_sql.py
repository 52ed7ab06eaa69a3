"""Every job whose result SQL can state returns exactly that result, on realistic, awkward and empty tables."""

import importlib
import importlib.util

import pytest

from starsift import catalog
from starsift.workspace import run_in_parallel
from tests.compare import assert_same_rows, run_sql

ORDERED_JOBS = {
    "category_rollup",
    "brand_rollup",
    "product_rollup",
    "folded_rollups",
    "monthly_rollup",
    "category_sentiment_counts",
    "category_average_rating",
    "year_month_sentiment",
    "brand_negative_percentage",
    "product_category_counts",
    "product_directory",
    "product_list",
}


def _jobs_with_sql():
    for name, job in catalog.jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and hasattr(
            importlib.import_module(module), name.upper()
        ):
            yield pytest.param(
                job, getattr(importlib.import_module(module), name.upper()), id=name
            )


@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_sql()))
def test_job_returns_what_its_sql_states(
    spark, job, statement, sample_dir, awkward_dir, empty_dir
):
    def compare(data_dir: str) -> None:
        expected = run_sql(statement, data_dir)
        assert len(expected) > 0 or data_dir == empty_dir
        assert_same_rows(
            job(spark, data_dir), expected, in_order=job.__name__ in ORDERED_JOBS
        )

    run_in_parallel(
        spark,
        lambda: compare(sample_dir),
        lambda: compare(awkward_dir),
        lambda: compare(empty_dir),
    )
