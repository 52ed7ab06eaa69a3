"""Write a job's tables, CSV files and documents to its output folder."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.schema import Schema, to_ddl
from starsift.sources.files import FileSystemClient, join
from starsift.workspace import run_in_parallel, new_run_dir

# RFC 4180 quoting. With default options, the reader would rewrite CRLF inside a field and drop a NUL before a quote.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_CSV_ROWS_PER_FILE = 500_000


class OutputFolder:
    """Writes named outputs under a root folder, which defaults to a new run folder in the session's shared workspace.

    Reusing a name overwrites the previous output. Existing data that is not a previous output is never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path) if path else new_run_dir(spark)
        self._is_new = not path

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join(self.root, name)

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps scan the files instead of recomputing it."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._claim(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a folder of CSV files with headers. Sort order is preserved across files, in file name order."""
        writer = df.write.options(
            **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
        writer.csv(self._claim(name), mode="overwrite")

    def csv_set(self, outputs: Mapping[str, DataFrame]) -> None:
        """Write multiple CSV outputs in parallel."""
        run_in_parallel(
            self.spark, *[partial(self.csv, name, df) for name, df in outputs.items()]
        )

    def read_csv(self, name: str, schema: Schema) -> DataFrame:
        """Read a CSV output. CSV does not distinguish '' from null, so both are read as null."""
        reader = self.spark.read.schema(to_ddl(schema)).options(
            **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.path(name))

    def text(self, name: str, text: str) -> None:
        """Write a short document as a single file."""
        FileSystemClient(self.spark).write_text(self._claim(name), text)

    def json(self, name: str, document: Mapping) -> None:
        """Write a short JSON document as a single file."""
        self.text(name, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def _claim(self, name: str) -> str:
        """Reserve and return an output path. An empty marker file in ``_results`` lets later runs overwrite it."""
        path = self.path(name)
        marker_path = self.path(f"_results/{name.replace('/', '.')}")
        if not self._is_new and not (fs := FileSystemClient(self.spark)).exists(
            marker_path
        ):
            if fs.exists(path):
                raise InputError(
                    f"{path} exists and is not an earlier result; choose another output folder."
                )
            fs.write_text(marker_path, "")
        return path
