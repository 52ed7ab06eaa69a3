"""Tests that writes to a versioned table are atomic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from starsift.errors import ConcurrentWriteError
from starsift.sources.versions import VersionedTable


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda version=None: VersionedTable(
        spark, tmp_path, {"key": "string", "value": "int"}, version
    )


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def read_table_as_dict(table: VersionedTable) -> dict:
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_replaces_only_specified_partitions_and_keeps_earlier_versions_readable(
    open_table, rows
):
    partition_expr = expr("left(key, 1)")
    assert read_table_as_dict(open_table()) == {}
    open_table().replace_parts(
        rows({"a": 1, "ab": 1, "b": 1, "c": 1}), partition_expr, [], source="first"
    )
    open_table().replace_parts(
        rows({"a": 2, "d": None}), partition_expr, ["a", "c", "d"], step=2
    )

    assert read_table_as_dict(open_table()) == {"a": 2, "b": 1, "d": None}
    assert open_table().read(["b", "z"]).collect() == [("b", 1)]
    assert open_table().version.parts["b"] == open_table(1).version.parts["b"]
    assert open_table().version.notes == {"source": "first", "step": 2}
    assert read_table_as_dict(open_table(1)) == {"a": 1, "ab": 1, "b": 1, "c": 1}


def test_failed_or_uncommitted_write_is_not_visible(spark, open_table, rows):
    open_table().overwrite(rows({"a": 1}))
    open_table().stage(rows({"a": 2}))
    with pytest.raises(SparkRuntimeException, match="broken"):
        open_table().overwrite(
            spark.range(8).selectExpr(
                "id AS key", "if(id = 7, raise_error('broken'), 3) AS value"
            )
        )
    assert read_table_as_dict(open_table()) == {"a": 1}


def test_second_concurrent_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.overwrite(rows({"a": 1}))
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite(rows({"b": 2}))
    assert read_table_as_dict(open_table()) == {"a": 1}
