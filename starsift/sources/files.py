"""Small-file utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Join path segments onto a base path."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match only this exact path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's direct children."""
        fs, hadoop_path = self._locate(folder)
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_whole(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        fs, hadoop_path = self._locate(path)
        return not fs.exists(hadoop_path) and fs.rename(
            self._path(temp_path), hadoop_path
        )
