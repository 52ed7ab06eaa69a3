"""End-to-end CLI tests, from file ingestion to prediction and reporting."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift import catalog, cli
from tests.builders import (
    to_export_rows,
    make_batch_row,
    to_csv_text,
    generate_labelled_reviews,
    make_raw_row,
    read_csv,
    make_stored_row,
    make_submission,
    write_model,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, *args, status: int = 0, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *flags, *args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_builds_model_store_and_report_from_csv_export(run, tmp_path):
    export_path, stop_words_path, store_dir, model_dir = (
        tmp_path / name for name in ("export.csv", "words.txt", "store", "run/model")
    )
    export_path.write_bytes(
        to_csv_text(
            to_export_rows(
                [
                    row
                    for row in generate_labelled_reviews(100)
                    if " " in row["review_text"]
                ]
            )
        ).encode()
    )
    stop_words_path.write_text("the\nis\n")

    train_summary = json.loads(
        run(
            "train",
            export=export_path,
            stop_words=stop_words_path,
            output=tmp_path / "run",
            store=store_dir,
        )
    )
    assert (
        train_summary["train_rows"],
        train_summary["test_rows"],
        train_summary["processed_rows"],
    ) == (76, 20, 96)
    assert (
        json.loads(run("predict", "Awful, it leaks", model=model_dir))[
            "predicted_sentiment"
        ]
        == "Negative"
    )
    assert "blank" in run("predict", "  ", model=model_dir, status=1)

    write_tables(
        tmp_path,
        prediction_batches=[make_batch_row(1, 1, "new")],
        incoming_reviews=[make_submission(1, "great")],
    )
    run(
        "load",
        batches=tmp_path / "prediction_batches.parquet",
        store=store_dir,
        output=tmp_path / "load",
    )
    assert (
        len(
            pq.read_table(
                run("dump", store=store_dir, output=tmp_path / "dump").strip()
            )
        )
        == 97
    )
    score_output = run(
        "score",
        model=model_dir,
        submissions=tmp_path / "incoming_reviews.parquet",
        output=tmp_path / "scores",
    )
    assert json.loads(score_output) == {"scored": 1}

    report_path = run("analyse", store=store_dir, output=tmp_path / "report").strip()
    assert "- All reviews: 97" in (tmp_path / report_path).read_text()
    assert {"the", "not"} & {
        row["term"] for row in read_csv(tmp_path / "report/negative_terms")
    } == {"not"}
    statement = "SELECT count(*) AS n FROM review_predictions WHERE review_id = :id"
    run(
        "sql",
        statement,
        "--bind",
        "id",
        "new",
        store=store_dir,
        output=tmp_path / "sql",
    )
    assert read_csv(tmp_path / "sql/answer") == [{"n": "1"}]


def test_review_from_watched_directory_appears_on_product_page(run, tmp_path):
    csv_dir = tmp_path / "csv"
    data_dir = write_model(tmp_path / "data")
    csv_dir.mkdir()
    (csv_dir / "march.csv").write_bytes(
        to_csv_text(
            [make_raw_row(reviews_rating="1", reviews_text="Lid leaks")]
        ).encode()
    )

    assert json.loads(run("ingest", csv=csv_dir, output=tmp_path / "ingest")) == {
        "landed": 1
    }
    run(
        "watch",
        csv=csv_dir,
        model=data_dir,
        store=f"{data_dir}/review_predictions.parquet",
        output=tmp_path / "watch",
    )
    run("run", "product_pages", data=data_dir, output=tmp_path / "pages")
    assert "leaks, lid, lid leaks" in run(
        "page", pages=tmp_path / "pages", product="Kettle"
    )
    assert "100.00% of its reviews" in run(
        "page", store=f"{data_dir}/review_predictions.parquet", product="Kettle"
    )


def test_load_requires_plain_parquet_table_to_be_imported_first(run, tmp_path):
    write_tables(
        tmp_path,
        review_predictions=[make_stored_row("old")],
        prediction_batches=[make_batch_row(1, 1, "new")],
    )
    table_dir = tmp_path / "review_predictions.parquet"
    store_dir = tmp_path / "store"
    load_options = {
        "batches": tmp_path / "prediction_batches.parquet",
        "output": tmp_path / "load",
    }

    assert "import it" in run("load", store=table_dir, status=1, **load_options)
    assert len(list(table_dir.iterdir())) == 1
    run("import", table=table_dir, store=store_dir)
    run("load", store=store_dir, **load_options)
    sql_output = run(
        "sql",
        "SELECT sort_array(collect_list(review_id)) FROM review_predictions",
        store=store_dir,
    )
    assert "[new, old]" in sql_output


def test_runs_job_by_name_with_settings(run, awkward_dir):
    assert "Lid leaks" in run(
        "run",
        "product_negative_reviews",
        "--set",
        "product",
        "One complaint",
        data=awkward_dir,
    )
    assert "Acme" not in run(
        "run", "brand_rollup", "--set", "min_reviews", "9999", data=awkward_dir
    )


def test_reports_user_errors_without_stack_trace(run, awkward_dir, tmp_path):
    assert "it has: min_reviews" in run(
        "run", "brand_rollup", "--set", "floor", "1", data=awkward_dir, status=1
    )
    assert "like 30" in run(
        "run",
        "brand_rollup",
        "--set",
        "min_reviews",
        "many",
        data=awkward_dir,
        status=1,
    )
    assert "There is no table" in run("run", "brand_rollup", data=tmp_path, status=1)


def test_lists_every_job_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("jobs").splitlines())
    assert descriptions.keys() == catalog.jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in catalog.jobs() if f"`{name}`" not in readme] == []
