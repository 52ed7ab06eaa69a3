"""Atomic writes on plain Parquet: write data to new directories, then commit a version that references them.

Each commit is a small numbered JSON manifest that lists the current directories. Readers load the latest manifest and
scan those directories directly, so they never see a partial write. Earlier versions remain readable.
"""

import bisect
import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.errors import ConcurrentWriteError
from starsift.schema import Schema, to_ddl
from starsift.sources.files import FileSystemClient, join, literal
from starsift.sources.parquet import conform_to_schema, empty_dataframe


@dataclass(frozen=True)
class Version:
    """A manifest of partition directories and commit metadata (``notes``). Paths are relative so the root can move."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionLog:
    """The commit log under a root directory, pinned to the version it was opened at until it publishes a new one."""

    def __init__(self, spark: SparkSession, path: str, number: int | None = None):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystemClient(spark)
        self.version = self.load(self._latest_number() if number is None else number)

    def load(self, number: int) -> Version:
        """Load a version by number. Version 0 is empty."""
        return (
            Version(**json.loads(self._files.read_text(self._version_file(number))))
            if number
            else Version()
        )

    def new_folder(self) -> str:
        """Return a unique staging path, which readers ignore until a published version references it."""
        return f"data/{self.version.number + 1:010d}-{uuid.uuid4().hex}"

    def locate(self, relative_dir: str) -> str:
        """Resolve a directory relative to the root to its full path."""
        return join(self.path, relative_dir)

    def successor(self, partition_dirs: dict[str, str], **notes) -> Version:
        """Build the next version, merging ``notes`` into the current commit metadata."""
        return Version(
            self.version.number + 1, partition_dirs, self.version.notes | notes
        )

    def publish(self, version: Version) -> None:
        """Atomically commit a version, making it visible to readers."""
        if not self._files.create_whole(
            self._version_file(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"Another job has written version {version.number} of {self.path}."
            )
        self.version = version

    def _version_file(self, number: int) -> str:
        return join(self.path, "versions", f"{number:010d}.json")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class VersionedTable(VersionLog):
    """A versioned table that supports full and per-partition overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, number: int | None = None
    ):
        super().__init__(spark, path, number)
        self.layout = schema

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        dirs = self.version.parts
        return self.read_folders(
            dirs[name]
            for name in (dirs if partitions is None else partitions)
            if name in dirs
        )

    def read_folders(
        self, dirs: Iterable[str], schema: Schema | None = None
    ) -> DataFrame:
        """Read the given directories, whether or not they have been committed."""
        schema = schema or self.layout
        paths = [literal(self.locate(directory)) for directory in dirs]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def overwrite(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df`` and save ``notes`` in the same commit."""
        self.publish(
            self.successor(
                {"all": self.stage(conform_to_schema(df, self.layout))}, **notes
            )
        )

    def replace_parts(
        self, df: DataFrame, partition_col: Column, replaced: Iterable[str], **notes
    ) -> None:
        """Overwrite the ``replaced`` partitions with ``df``. ``partition_col`` must yield path-safe partition names."""
        staging_dir = self.new_folder()
        output_df = (
            conform_to_schema(df, self.layout)
            .withColumn("part", partition_col)
            .hint("rebalance", "part")
        )
        output_df.write.parquet(self.locate(staging_dir), partitionBy="part")
        self.publish(
            self.successor(
                self._parts_except(replaced) | self._parts_in(staging_dir), **notes
            )
        )

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new directory without committing it, and return its relative path."""
        staging_dir = self.new_folder()
        df.write.parquet(self.locate(staging_dir))
        return staging_dir

    def _parts_except(self, replaced: Iterable[str]) -> dict[str, str]:
        replaced = set(replaced)
        return {
            name: directory
            for name, directory in self.version.parts.items()
            if name not in replaced
        }

    def _parts_in(self, staging_dir: str) -> dict[str, str]:
        """Map each partition written under ``staging_dir`` to its directory."""
        names = self._files.names(self.locate(staging_dir))
        return {
            name.removeprefix("part="): join(staging_dir, name)
            for name in names
            if name.startswith("part=")
        }


def parts_of(df: DataFrame, partition_col: Column) -> list[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return [
        name for (name,) in df.select(partition_col.cast("string")).distinct().collect()
    ]
