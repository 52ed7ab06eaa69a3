"""Test cluster requirements: jobs use a shared directory and run without the package installed on executors."""

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from starsift import workspace
from starsift.errors import InputError
from starsift.functions import softmax_batches, term_batches


def session(master: str, conf: dict) -> Mock:
    """Return a mock SparkSession, since the tests have no cluster."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_dir = workspace.new_run_dir(spark)
    second_dir = workspace.new_run_dir(spark)
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/starsift-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session(master, {}))


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        workspace.run_in_parallel(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory


def test_run_in_parallel_preserves_order_and_inherits_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        results = workspace.run_in_parallel(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.scheduler.pool")
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [1, "reports"]


def test_executor_helpers_work_without_package_installed():
    script = """
import pickle, sys, pyarrow
sys.modules["starsift"] = None
find_terms, _ = pickle.load(sys.stdin.buffer)
print(find_terms(pyarrow.array(["not good"]), []).terms.to_pylist())
"""
    pickled_helpers = cloudpickle.dumps(
        (term_batches.find_terms, softmax_batches.gradient_and_loss)
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_helpers,
        capture_output=True,
        check=True,
    )
    assert result.stdout.decode().strip() == "['not', 'good', 'not good']"
