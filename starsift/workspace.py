"""Helpers for managing a session's shared working directory and running job steps."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift.errors import InputError

_MAX_PARALLEL_STEPS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/starsift-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics(
    write: Callable[[DataFrame], Any], rows: DataFrame, /, **totals: Column
) -> tuple[Any, dict]:
    """Return the result of ``write(rows)`` and the named aggregate metrics, observed in the same pass.

    ``write`` must evaluate the rows once, without a shuffle: retried tasks are counted once only in the final stage.
    """
    if not totals:
        return write(rows), {}
    observation = Observation()
    result = write(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in totals.items()]
        )
    )
    return result, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class _ConfigRefCount:
    """Tracks a config's original value and the number of threads that need it enabled."""

    def __init__(self, before: str | None):
        self.before, self.users = before, 0


@contextmanager
def switched_on(spark: SparkSession, key: str) -> Iterator[None]:
    """Enable a session config, and restore it when the last ``with`` block using it in any thread exits."""
    lock, ref_counts = vars(spark).setdefault(
        "_starsift_switches", (threading.Lock(), {})
    )
    with lock:
        ref_count = ref_counts.setdefault(
            key, _ConfigRefCount(spark.conf.get(key, None))
        )
        ref_count.users += 1
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        with lock:
            ref_count.users -= 1
            if not ref_count.users:
                del ref_counts[key]
                if ref_count.before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, ref_count.before)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, since running small ones sequentially underuses the cluster."""
    with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
