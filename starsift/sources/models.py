"""Model persistence. A model is stored as two tables in one folder: ``saved_model`` and its training ``stop_words``.

Saving writes both to a new version folder under the model path before publishing it, so a failed save leaves the
previous model active. An unversioned folder that contains the two tables directly can also be loaded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.operators.scoring import (
    INTERCEPT,
    JoinedModel,
    Model,
    SentimentModel,
    weight_columns,
)
from starsift.operators.tfidf import MAX_SHARED_TERMS, Vocabulary
from starsift.schema import LABELS
from starsift.sources import tables
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import open_parquet, require_columns
from starsift.sources.versions import VersionLog
from starsift.workspace import run_in_parallel


def save_model(spark: SparkSession, model: SentimentModel, model_dir: str) -> DataFrame:
    """Save a model as the current version in ``model_dir`` and return its saved weights table."""
    version_log = VersionLog(spark, model_dir)
    version = version_log.successor({"model": version_log.new_folder()})
    output = OutputFolder(spark, version_log.locate(version.parts["model"]))
    weights_df = model.to_table(spark).withMetadata(
        "term", {"labels": list(model.labels)}
    )
    stop_words_df = spark.createDataFrame(
        pa.table({"word": pa.array(model.vocabulary.stop_words, pa.string())})
    )
    saved_df, _ = run_in_parallel(
        spark,
        lambda: output.table("saved_model.parquet", weights_df.coalesce(1)),
        lambda: output.table("stop_words.parquet", stop_words_df.coalesce(1)),
    )
    version_log.publish(version)
    return saved_df


def load_model(
    spark: SparkSession, model_dir: str, max_shared_terms: int = MAX_SHARED_TERMS
) -> Model:
    """Load a saved model. Above ``max_shared_terms`` terms, the weights stay in a DataFrame and scoring uses joins."""
    max_rows = max_shared_terms + 1
    version_log = VersionLog(spark, model_dir)
    version_dir = (
        version_log.locate(version_log.version.parts["model"])
        if version_log.version.number
        else model_dir
    )
    try:
        (labels, weights_df, head), stop_words = run_in_parallel(
            spark,
            lambda: _read_weights(spark, version_dir, max_rows + 1),
            lambda: tables.read_stop_words(
                spark, tables.table_path(version_dir, "stop_words")
            ),
        )
    except InputError as error:
        raise InputError(
            f"The saved model in {model_dir} is missing or incomplete; train one first. {error}"
        ) from None
    if len(head) > max_rows:
        return JoinedModel(weights_df, labels, stop_words)

    weights = np.array([head[name].to_numpy() for name in weight_columns(labels)])
    is_term = head["term"].to_numpy() != INTERCEPT
    vocabulary = Vocabulary(
        head["term"].filter(is_term).combine_chunks(),
        head["idf"].to_numpy()[is_term],
        stop_words,
    )
    return SentimentModel(
        vocabulary,
        labels,
        np.column_stack([weights[:, is_term], weights[:, ~is_term].sum(axis=1)]),
    )


def _read_weights(
    spark: SparkSession, model_dir: str, row_limit: int
) -> tuple[tuple[str, ...], DataFrame, pa.Table]:
    """Return the labels, the weights table and its first rows. Without label metadata, default to ``LABELS``."""
    path = tables.table_path(model_dir, "saved_model")
    weights_df = require_columns(open_parquet(spark, path), ["term", "idf"], path)
    labels = tuple(weights_df.schema["term"].metadata.get("labels", LABELS))
    weights_df = require_columns(weights_df, weight_columns(labels), path).select(
        "term", "idf", *weight_columns(labels)
    )
    return labels, weights_df, weights_df.limit(row_limit).toArrow().sort_by("term")
