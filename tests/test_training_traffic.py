"""Tests that each training pass collects one gradient to the driver, regardless of partition count."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from starsift.operators import training
from starsift.plans import export_runs, modelling
from starsift.schema import LABELS
from tests import plain
from tests.builders import (
    STOP_WORDS,
    to_export_rows,
    generate_labelled_reviews,
    write_tables,
)

REVIEWS = generate_labelled_reviews(120)
NUM_FILES = 4


@pytest.fixture
def gradients_per_pass(spark, tmp_path, set_conf, monkeypatch):
    """Return a function that runs a job on partitioned reviews and reports its largest collect size, in gradients."""
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = write_tables(
        tmp_path, stop_words=[{"word": word} for word in STOP_WORDS]
    )
    for offset in range(NUM_FILES):
        write_tables(
            data_dir,
            review_predictions=REVIEWS[offset::NUM_FILES],
            review_export=to_export_rows(REVIEWS[offset::NUM_FILES]),
        )
    vocabulary, _ = plain.features([row["review_text"] for row in REVIEWS], STOP_WORDS)
    gradient = np.zeros((len(LABELS), len(vocabulary) + 1))
    payload_sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        values = original_collect(rdd)
        payload_sizes.append(len(pickle.dumps(values)))
        return values

    def run(job) -> int:
        monkeypatch.setattr(RDD, "collect", collect_and_record_size)
        job(spark, data_dir)
        return round(max(payload_sizes) / gradient.nbytes)

    return run


@pytest.mark.parametrize(
    ("partitions", "sums_per_task"), [(1, 64), (4, 64), (5, 2), (10, 3)]
)
def test_tree_sum_adds_each_array_once_even_with_empty_partitions(
    spark, monkeypatch, partitions, sums_per_task
):
    monkeypatch.setattr(training, "PARTIAL_SUMS_PER_TASK", sums_per_task)
    arrays_rdd = spark.sparkContext.parallelize(list(np.eye(7)), partitions)
    assert training._tree_sum(arrays_rdd).tolist() == [1] * 7


def test_regularisation_search_collects_one_gradient_per_pass(gradients_per_pass):
    assert gradients_per_pass(modelling.regularisation_search) == 1


def test_export_to_model_run_collects_one_gradient_per_pass(gradients_per_pass):
    assert gradients_per_pass(export_runs.export_to_model_run) == 1


def test_export_to_store_run_collects_one_gradient_per_pass(gradients_per_pass):
    assert gradients_per_pass(export_runs.export_to_store_run) == 1


def test_holdout_confusion_collects_one_gradient_per_pass(gradients_per_pass):
    assert gradients_per_pass(export_runs.holdout_confusion) == 1
