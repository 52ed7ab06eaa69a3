"""Corpus pipeline: filter toxic, duplicate and contaminated documents, balance sources, and write token files.

Each stage consumes the output of the previous one. Rows with a null ``doc_id`` are dropped and the rest deduplicated by
``doc_id``. Null text is treated as empty, all columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, length, lit, struct

from starsift.llm import corpus, decontamination, mixing, near_dedup, token_files
from starsift.llm.queries import TOKENIZER_FILE
from starsift.llm.staging import stage
from starsift.llm.tokenizing import resolve_tokenizer_path
from starsift.llm.toxicity import ToxicityModel
from starsift.operators.joins import fits_broadcast
from starsift.workspace import new_run_dir


def _exclude_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove rejected documents with an anti join. Broadcast the IDs if they fit, to avoid shuffling the text."""
    doc_ids = stage(rejected.select("doc_id"))
    doc_ids = (
        broadcast(doc_ids) if fits_broadcast(doc_ids) else doc_ids.hint("shuffle_hash")
    )
    return (
        corpus.deduplicate_by_doc_id(docs)
        .join(doc_ids, "doc_id", "left_anti")
        .select(*map(corpus.column, docs.columns))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table in ``sf_dir`` and keep documents that score below 0.5."""
    model = ToxicityModel.train(docs, corpus.read(spark, sf_dir, "labels"))
    return _exclude_rejected_docs(docs, model.score(docs).filter("score >= 0.5"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return _exclude_rejected_docs(
        docs, near_dedup.find_duplicate_clusters(docs).filter("class_id != doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    contamination = decontamination.find_contamination(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected_docs(docs, contamination.filter("contaminated"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources using temperature-scaled weights and return the selected documents in mix order.

    Sources up to the median size are kept in full. Larger ones are capped at the geometric mean of their size and the
    median. Documents are never split, so a source can exceed its quota by the remainder of its last document.

    Documents are ordered by the mix position of their midpoint, so a source can drift from its schedule by up to a
    block plus half its longest document, rather than by under a block. Those with a midpoint past the quota sort last.
    """
    streams = mixing.Streams.of(docs)
    quotas = streams.tempered_quotas()
    spans = mixing.mix_sources(streams, quotas, sum(quotas.values()))
    spans = corpus.join_on_doc_id(
        spans, streams.documents.selectExpr("doc_id", "size DIV 2 AS middle")
    )
    midpoint_pos = expr(
        "min(position) FILTER (WHERE middle >= start AND middle < start + length)"
    )
    overflow_pos = sum(quotas.values()) * streams.block_chars + F.min("position")
    positions = stage(
        spans.groupBy("doc_id").agg(
            coalesce(midpoint_pos, overflow_pos).alias("position")
        )
    )
    rows = corpus.deduplicate_by_doc_id(docs).select(
        "doc_id", struct(*map(corpus.column, docs.columns)).alias("row")
    )
    return corpus.join_on_doc_id(rows, positions).orderBy("position").select("row.*")


def _get_parquet_row_order(docs: DataFrame) -> Column | None:
    """Return a sort key that restores the write order of a Parquet table, or None for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
        sort_key = struct(
            length(metadata.file_name), metadata.file_name, metadata.row_index
        )
        docs.select(sort_key)
    except AnalysisException:
        return None
    return sort_key


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory in mix order and return each document's location in them."""
    output_dir = new_run_dir(spark)
    token_files.write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        order=_get_parquet_row_order(docs),
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False).withColumn(
        "folder", lit(output_dir)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", balance_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = corpus.read(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
