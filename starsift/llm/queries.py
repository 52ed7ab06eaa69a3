"""Queries that run each operator with production settings on the full ``documents`` table of a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from starsift.llm import (
    corpus,
    decontamination,
    mixing,
    near_dedup,
    substring_dedup,
    suffix_dedup,
    token_counts,
    token_files,
)
from starsift.llm.language_model import PitmanYorModel
from starsift.llm.tokenizing import resolve_tokenizer_path
from starsift.llm.toxicity import ToxicityModel
from starsift.workspace import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

_REMOVED_COUNT_EXPR = (
    "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining text."""
    return suffix_dedup.remove_repeated_bytes(corpus.read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        _REMOVED_COUNT_EXPR,
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences and return each document's removal count and a hash of its remaining text."""
    return substring_dedup.remove_repeated_words(
        corpus.read(spark, data_dir)
    ).selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_EXPR, "sha2(kept, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document ID."""
    return near_dedup.find_duplicate_clusters(corpus.read(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from the ``benchmark`` table, and which items it matches."""
    return decontamination.find_contamination(
        corpus.read(spark, data_dir), corpus.read(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule with as many blocks as the corpus, weighting sources by the square root of their size."""
    streams = mixing.Streams.of(corpus.read(spark, data_dir))
    return mixing.mix_sources(
        streams, streams.tempered_weights(), sum(streams.blocks().values())
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a model trained on 6/7 of the corpus and an add-one unigram baseline."""
    docs = corpus.read(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = PitmanYorModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one fifth of them from training."""
    docs = corpus.read(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = ToxicityModel.train(
        docs, corpus.read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model over a public 32,000-piece vocabulary."""
    piece_scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(corpus.read(spark, data_dir), piece_scores)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    token_dir = output_dir or new_run_dir(spark)
    token_files.write_token_files(
        corpus.read(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return token_files.read_token_files(spark, token_dir, with_ids=False)
