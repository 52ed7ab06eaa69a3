"""Run user-supplied SQL against a single table, blocking writes, external code and access to other data."""

import json
import re
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starsift.errors import InputError

# Allow leaf nodes that read no external data; reject operators and expressions that run anything but built-in SQL.
_ALLOWED_SOURCE_NODES = "OneRowRelation LocalRelation ResolvedInlineTable Range CTERelationRef UnionLoopRef".split()
_EXTERNAL_CODE_PATTERN = re.compile(
    r"ScriptTransformation|Reflect|UD[AT]?F|ScalaAggregator|SQL\w*Function|^View$|^Apply|^V2"
)


def _iter_plan_nodes(tree) -> Iterator[dict]:
    """Yield every operator and expression in a JSON query plan, including those in subqueries."""
    if isinstance(tree, dict) and "class" in tree:
        yield tree
    if isinstance(tree, dict | list):
        for child in tree.values() if isinstance(tree, dict) else tree:
            yield from _iter_plan_nodes(child)


def _validate_table_access(
    df: DataFrame, table: str, body: str, parameters: dict
) -> None:
    """Analyze the query against a stub with the same schema, so any table left in the plan is unauthorized."""
    spark = df.sparkSession
    stub_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in df.dtypes
    )
    query = f"WITH {table} AS (SELECT {stub_columns}) {body}"

    if "${" in body:
        raise InputError(
            f"A query may read nothing but {table}, and Spark would fill in ${{...}} from its environment."
        )
    # Check the parsed plan first, because analysis would open the files behind an identifier like parquet.`path`.
    for node in _iter_plan_nodes(
        json.loads(
            spark._jsparkSession.sessionState().sqlParser().parsePlan(query).toJSON()
        )
    ):
        if (
            node["class"].endswith(".UnresolvedRelation")
            and "," in node["multipartIdentifier"]
        ):
            raise InputError(f"A query may read nothing but {table}.")
    for node in _iter_plan_nodes(
        json.loads(
            spark.sql(query, args=parameters)._jdf.queryExecution().analyzed().toJSON()
        )
    ):
        package, _, node_type = node["class"].rpartition(".")
        is_source = node["num-children"] == 0 and ".expressions" not in package
        if _EXTERNAL_CODE_PATTERN.search(node_type) or (
            is_source and node_type not in _ALLOWED_SOURCE_NODES
        ):
            raise InputError(
                f"A query may read nothing but {table}, with built-in functions; this one has a {node_type}."
            )


def run_select_query(
    df: DataFrame, table: str, statement: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run a SELECT statement with ``df`` exposed as ``table``. Wrapping it in a subquery prevents DDL and DML."""
    body = f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)"
    try:
        _validate_table_access(df, table, body, dict(parameters))
        template = f"WITH {table} AS (SELECT * FROM {{rows}}) " + body.replace(
            "{", "{{"
        ).replace("}", "}}")
        return df.sparkSession.sql(template, args=dict(parameters), rows=df)
    except AnalysisException as error:
        raise InputError(
            f"This is not a query that the store can answer: {error.getMessage()}"
        ) from None
