"""Write a corpus as compressed token id files (see ``token_format``) and read it back in parallel.

Documents are range-partitioned by sort key, and each task writes its own files. A file is visible to readers only once
it is listed in the ``manifest`` table in the same directory. Spark commits that table, and every task attempt uses
unique file names, so a lost executor can leave orphan files but never incorrect or duplicate output.
"""

import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.errors import InputError
from starsift.llm import corpus
from starsift.llm.ordering import with_exclusive_prefix_sum
from starsift.llm.staging import stage, compute_task_count
from starsift.llm.token_format import TokenFile, checksum, encode_file
from starsift.llm.tokenizing import Encoder
from starsift.llm.words import chunk_by_size, slice_batches
from starsift.schema import to_ddl
from starsift.sources.files import FileSystemClient, join, literal

TASK_BYTES = 32 << 20
FILE_BYTES = 40 << 20

_MANIFEST_COLUMN_TYPES = {"file": "string"} | dict.fromkeys(
    ["n_documents", "n_tokens", "n_bytes"], "long"
)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Write the token ids of each text, followed by ``eos_id``, and return the manifest.

    Documents are sorted by ``order``, if given, and then by id. A null or empty text produces only ``eos_id``.
    ``output_dir`` must be accessible to all executors and contain no previous output. The tokenizer file is needed
    only on the driver.

    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored regardless of name. Empty input returns no rows.
    """
    docs = corpus.texts(
        docs, (col("doc_id") if order is None else order).alias("order")
    )
    spark = docs.sparkSession
    fs_client = FileSystemClient(docs.sparkSession)
    output_dir = fs_client.absolute(output_dir)
    if fs_client.exists(join(output_dir, "manifest")):
        raise InputError(f"{output_dir} already holds token files.")
    encoder = Encoder.from_file(tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, chunk in enumerate(
            chunk_by_size(
                slice_batches(batches), lambda batch: batch.nbytes, FILE_BYTES
            )
        ):
            encoded = encoder.encode([batch["text"] for batch in chunk])
            doc_ids = np.concatenate([batch["doc_id"].to_numpy() for batch in chunk])
            lengths = np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])
            dtype = np.promote_types(encoded[0][0].dtype, np.min_scalar_type(eos_id))
            ids = np.concatenate(
                [
                    np.insert(ids.astype(dtype), offsets[1:], eos_id)
                    for ids, offsets in encoded
                ]
            )
            del encoded
            content = encode_file(doc_ids, lengths, ids)
            file_name = (
                f"tokens-{partition_id:010d}-{file_index:06d}-{uuid4().hex[:12]}.rans"
            )
            filesystem, path = _locate(output_dir)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                stream.write(content)
            entry = [file_name, len(doc_ids), len(ids), len(content)]
            yield pa.record_batch(
                [[value] for value in entry], list(_MANIFEST_COLUMN_TYPES)
            )

    partitioned = docs.repartitionByRange(
        compute_task_count(spark, corpus.count_text_bytes(docs), TASK_BYTES),
        "order",
        "doc_id",
    )
    manifest = stage(
        partitioned.sortWithinPartitions("order", "doc_id")
        .drop("order")
        .mapInArrow(write_partition, to_ddl(_MANIFEST_COLUMN_TYPES))
    )
    with_exclusive_prefix_sum(manifest, "start", "n_tokens", ["file"]).write.parquet(
        join(output_dir, "manifest")
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per ``file`` with its sizes and ``start``, the total token count of all preceding files."""
    return spark.read.schema(
        to_ddl(_MANIFEST_COLUMN_TYPES | {"start": "long"})
    ).parquet(literal(join(input_dir, "manifest")))


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all token files.

    Return each document's ``start`` offset in the corpus, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.
    """
    input_dir = FileSystemClient(spark).absolute(input_dir)

    def read_file(file_name: str, start: int) -> Iterator[pa.RecordBatch]:
        filesystem, path = _locate(input_dir)
        with filesystem.open_input_file(f"{path}/{file_name}") as stream:
            token_file = TokenFile(stream)
            for doc_slice, ids in token_file.runs():
                offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
                relative_offsets = offsets - offsets[0]
                columns = {
                    "doc_id": token_file.doc_ids[doc_slice],
                    "start": offsets[:-1] + start,
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        checksum(doc_tokens)
                        for doc_tokens in np.split(ids, relative_offsets[1:-1])
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        relative_offsets.astype(np.int32), ids.astype(np.int32)
                    )
                yield pa.record_batch(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"])

    manifest = read_manifest(spark, input_dir).select("file", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_partition, schema
    )
