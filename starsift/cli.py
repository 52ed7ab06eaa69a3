"""The command line. Master, memory and other Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsift import catalog
from starsift.errors import InputError, StarsiftError
from starsift.operators import products, scoring, upserts
from starsift.operators.splitting import DEFAULT_SEED
from starsift.plans import analytics, export_runs, exports, loads, predictions, reports
from starsift.schema import BATCH_ROW_SCHEMA, MIN_REVIEWS
from starsift.sources.database import read_database_table
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import read_parquet
from starsift.sources.store import ReviewStore, read_store
from starsift.sources.tables import read_stop_words, standard_stop_words
from starsift.streaming import intake

_OPTION_HELP = {
    "export": "raw export: a Parquet table, a CSV file or a folder of CSV files",
    "csv": "folder of delivered CSV files",
    "stop-words": "a Parquet table with the column 'word', or a .txt file with a word per line; default: English",
    "output": "folder for the results",
    "store": "the review store",
    "model": "folder of a saved model",
    "submissions": "Parquet table with submission_id and review_text",
    "batches": "Parquet table of write batches",
    "url": "JDBC address of a database; the login is read from STARSIFT_DB_USER and STARSIFT_DB_PASSWORD",
    "table": "path of a Parquet table of reviews, or its name in the database",
    "pages": "output folder of the job product_pages",
    "product": "product name",
    "data": "folder of the input tables",
    "every": "look for new files at this interval, such as '1 minute', instead of ending when caught up",
}
_MAX_DISPLAY_ROWS = 50
_NAME_VALUE_ARG_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def _print_json(document: dict) -> None:
    print(json.dumps(document, indent=2))


def _stop_words(spark: SparkSession, path: str | None) -> list[str]:
    return read_stop_words(spark, path) if path else standard_stop_words()


def _train(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean an export, train and evaluate the model and write reports; with --store, also store the reviews."""
    stop_words = _stop_words(spark, args.stop_words)
    store = args.store and ReviewStore(spark, args.store)
    run = export_runs.run_export(
        spark, args.export, stop_words, args.output, store, seed=args.seed
    )
    _print_json(run.metrics.first().asDict() | (run.store_report or {}))
    return int(
        run.store_report is not None
        and run.store_report["status"] == upserts.ROLLED_BACK
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write rollups, complaint terms, chart series and the insight report for a review store."""
    reports.analyse_store(
        spark,
        args.store,
        _stop_words(spark, args.stop_words),
        args.output,
        args.min_reviews,
    )
    print(OutputFolder(spark, args.output).path(reports.REPORT_FILE))


def _insights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do it all: train on an export, upsert its scored reviews into a store, and write the report on that store."""
    store = ReviewStore(spark, args.store)
    stop_words = _stop_words(spark, args.stop_words)
    export_runs.run_to_insights(args.export, store, stop_words, args.output).show(
        _MAX_DISPLAY_ROWS, truncate=60
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a table of new review texts with a saved model."""
    _print_json(
        {
            "scored": predictions.predict_submissions(
                spark, args.model, args.submissions, args.output
            ).count()
        }
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try a saved model on one review text."""
    review = spark.createDataFrame(
        [(0, args.text)], "submission_id bigint, review_text string"
    )
    scored = scoring.score_submissions(
        review, load_model(spark, args.model), "predicted_sentiment", "probability"
    )
    prediction = scored.drop("submission_id").first()
    if prediction is None:
        raise InputError("The review text is blank.")
    _print_json(prediction.asDict())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the sound records of delivered CSV files as a raw table, and quarantine the rest."""
    _print_json(
        {"landed": exports.ingest_csv_folder(spark, args.csv, args.output).count()}
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply write batches to a store, each all or nothing. Batches that it has already settled are skipped."""
    batches = read_parquet(spark, args.batches, BATCH_ROW_SCHEMA)
    _print_json(
        loads.load_and_report(
            ReviewStore(spark, args.store), batches, OutputFolder(spark, args.output)
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, score and store the CSV files that are delivered to a folder."""
    model = load_model(spark, args.model)
    output = OutputFolder(spark, args.output)
    intake.start_folder_loading(
        args.csv, model, args.store, output, args.every
    ).awaitTermination()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store with the reviews of a Parquet table or, with --url, of a table in a SQL database."""
    if args.url:
        variables = {"user": "STARSIFT_DB_USER", "password": "STARSIFT_DB_PASSWORD"}
        login = {
            name: os.environ[variable]
            for name, variable in variables.items()
            if variable in os.environ
        }
        reviews = read_database_table(spark, args.url, args.table, login)
    else:
        reviews = read_store(spark, args.table)
    loads.import_reviews(reviews, ReviewStore(spark, args.store))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SELECT statement on a store, which it calls review_predictions; with --output, write all rows as CSV."""
    result = analytics.query_reviews(
        read_store(spark, args.store), args.statement, dict(args.bind)
    )
    if args.output:
        OutputFolder(spark, args.output).csv("answer", result)
    else:
        result.show(truncate=60)


def _dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reviews of a store as one plain Parquet table for other tools, and print its path."""
    output = OutputFolder(spark, args.output)
    output.table("reviews.parquet", read_store(spark, args.store))
    print(output.path("reviews.parquet"))


def _page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one product's page: live from a --store, or as the job product_pages wrote it to --pages."""
    if bool(args.store) == bool(args.pages):
        raise InputError("Name either --store or --pages.")
    if args.store:
        reviews = products.filter_by_product(
            read_store(spark, args.store), args.product
        )
        reports.build_product_page(reviews, _stop_words(spark, args.stop_words)).show(
            _MAX_DISPLAY_ROWS, truncate=80
        )
    else:
        for rows in reports.read_product_page(spark, args.pages, args.product).values():
            rows.drop("product").show(truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job over a folder of input tables and show the start of its result."""
    job = catalog.jobs()[args.job]
    accepted = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = {"output_dir": args.output} if "output_dir" in accepted else {}
    for name, value in args.set:
        if name not in accepted:
            raise InputError(
                f"{args.job} has no setting {name}; it has: {', '.join(accepted) or 'none'}."
            )
        try:
            settings[name] = (
                value
                if isinstance(accepted[name].default, str | None)
                else json.loads(value)
            )
        except json.JSONDecodeError:
            raise InputError(
                f"The setting {name} needs a value like {json.dumps(accepted[name].default)}."
            ) from None
    result = job(spark, args.data, **settings)
    if args.output:
        result = OutputFolder(spark, args.output).table(f"results/{args.job}", result)
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Customer review analytics on Apache Spark."
    )
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add(
        action: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, help=_OPTION_HELP[name]
            )
        return command

    add(_train, ["export", "output"], ["stop-words", "store"]).add_argument(
        "--seed", type=int, default=DEFAULT_SEED
    )
    add(_analyse, ["store", "output"], ["stop-words"]).add_argument(
        "--min-reviews", type=int, default=MIN_REVIEWS
    )
    add(_insights, ["export", "store", "output"], ["stop-words"])
    add(_score, ["model", "submissions", "output"])
    add(_predict, ["model"]).add_argument("text")
    add(_ingest, ["csv", "output"])
    add(_load, ["batches", "store", "output"])
    add(_watch, ["csv", "model", "store", "output"], ["every"])
    add(_import, ["table", "store"], ["url"])
    sql = add(_sql, ["store"], ["output"])
    sql.add_argument("statement")
    sql.add_argument(
        "--bind", help="the value for the marker :NAME", **_NAME_VALUE_ARG_KWARGS
    )
    add(_dump, ["store", "output"])
    add(_page, ["product"], ["store", "pages", "stop-words"])
    run = add(_run, ["data"], ["output"])
    run.add_argument("job", choices=catalog.jobs(), metavar="job")
    run.add_argument("--set", help="a setting of the job", **_NAME_VALUE_ARG_KWARGS)
    return parser


def _create_spark_session(with_ui: bool) -> SparkSession:
    # Recording the Python call site of every expression slows down building a plan several times over.
    settings = {
        "spark.ui.enabled": with_ui,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return SparkSession.builder.appName("starsift").config(map=settings).getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        return args.action(_create_spark_session(args.ui), args) or 0
    except StarsiftError as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
