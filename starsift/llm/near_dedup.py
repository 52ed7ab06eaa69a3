"""Cluster near duplicates using ProbMinHash signatures, LSH banding and exact verification.

1. Documents with identical weighted shingles are exact duplicates; the lowest id represents them in later steps.
2. Representatives that match in a signature band share a bucket. Buckets with identical members are deduplicated and
   heavily overlapping buckets are merged, so that a near duplicate is not shuffled once per band.
3. Each task verifies one block of a bucket at a time and emits only edges that merge two clusters, never all pairs.
4. The clusters are the connected components of these edges.

A large bucket is split into blocks, and its leader is replicated to each one. Members connected to the leader do not
need to be compared with each other. Only the remaining unmatched members are then compared against all blocks. The
cost of a large group of near duplicates is therefore linear in its size, and no connection within a bucket is missed.

Boilerplate produces buckets in which all texts are unmatched. When it is cheaper than cross-block comparison, their
members are rebucketed by their rarest shingles, at least one of which near duplicates must share (prefix filtering;
Chaudhuri, Ganti and Kaushik, 2006). Texts that share only boilerplate are then not compared, again with no loss of recall.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from starsift.llm import corpus, prob_minhash
from starsift.llm.components import find_connected_components
from starsift.llm.prob_minhash import Bag, Shingles
from starsift.llm.staging import stage, aggregate_for_skew_join
from starsift.llm.words import slice_batches
from starsift.operators.joins import lookup_join

# Average text size per block. Short texts count as _LEAST_BYTES, which also bounds the number of members per block.
BLOCK_BYTES = 2 << 20
_LEAST_BYTES = 4096

# Buckets with more blocks of unmatched members than this are candidates for rebucketing.
STRAY_BLOCKS = 4

_OWN_BLOCK = "pmod(xxhash64(doc_id), blocks)"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH candidate generation settings for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s ** band_rows) ** bands. With the defaults this
    is 99.995% at s = 0.8 and increases with s.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5


def _compute_minhash_batches(
    matching: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 18):
        shingles = Shingles.of(batch["text"], matching.shingle_words)
        signatures = prob_minhash.compute_signatures(
            shingles, matching.bands * matching.band_rows
        )
        band_keys = prob_minhash.compute_band_keys(signatures, matching.bands)
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys.ravel(), matching.bands
        ).cast(pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bytes": batch["bytes"],
                "digest": shingles.digests(),
                "buckets": buckets,
            }
        )


def _cluster_similar_bags(bags: list[Bag], threshold: float) -> np.ndarray:
    """Return the lowest index in each bag's connected component, skipping pairs that are already connected."""
    is_candidate = prob_minhash.compute_similarity_upper_bounds(bags) >= threshold
    roots = np.full(len(bags), -1)
    for root in range(len(bags)):
        if roots[root] < 0:
            roots[root], stack = root, [root]
            while stack:
                current = stack.pop()
                for candidate in np.flatnonzero(is_candidate[current] & (roots < 0)):
                    if (
                        prob_minhash.probability_jaccard(bags[current], bags[candidate])
                        >= threshold - 1e-12
                    ):
                        roots[candidate] = root
                        stack.append(candidate)
    return roots


def _verify_candidates(tiles_df: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Cluster the texts in each ``tile`` of a ``bucket``. Assign each ``doc_id`` a ``root``, preferring the leader."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            key_columns = [
                batch[name].to_pylist() for name in ("bucket", "tile", "doc_id")
            ]
            yield from zip(
                *key_columns, Shingles.of(batch["text"], matching.shingle_words).bags()
            )

    def cluster_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (bucket, _), tile_members in itertools.groupby(
            iter_members(batches), lambda member: member[:2]
        ):
            _, _, doc_ids, bags = zip(*tile_members)
            roots = _cluster_similar_bags(bags, matching.threshold)
            yield from (
                (bucket, doc_id, doc_ids[root]) for doc_id, root in zip(doc_ids, roots)
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = cluster_tiles(batches)
        while chunk := list(itertools.islice(rows, 10_000)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), ["bucket", "doc_id", "root"]
            )

    sorted_df = tiles_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", desc("leads"), "doc_id"
    )
    return sorted_df.mapInArrow(verify_partition, "bucket long, doc_id long, root long")


def _get_bucket_members(entries_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` of each non-singleton ``bucket``, with the bucket's ``leader`` and number of ``blocks``."""
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum("bytes").alias("load"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
    )
    distinct_buckets_df = (
        bucket_stats_df.filter("size > 1")
        .groupBy("size", "load", "membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    members_df = stage(
        entries_df.join(distinct_buckets_df.drop("membership").hint("merge"), "bucket")
    )

    # The member with the most collisions across all bands is likely to match the most others and leave few unmatched.
    collisions_df = (
        members_df.groupBy("doc_id").agg(F.sum("size").alias("reach")).hint("merge")
    )
    leader_col = max_by("doc_id", struct("reach", "doc_id")).alias("leader")
    merged_df = _merge_buckets_by_leader(
        members_df.join(
            aggregate_for_skew_join(
                members_df.join(collisions_df, "doc_id"), "bucket", leader_col
            ),
            "bucket",
        )
    )
    return stage(
        merged_df.withColumn("blocks", ceil(col("load") / BLOCK_BYTES)).drop("load")
    )


def _merge_buckets_by_leader(members_df: DataFrame) -> DataFrame:
    """Merge buckets with the same leader if the result fits in one block or does not increase the pair count."""
    leader_members_df = members_df.groupBy("leader", "doc_id", "bytes").agg(
        expr("collect_list(struct(bucket, load)) AS own")
    )
    merged_bucket_col = expr(
        "struct(min(array_min(own.bucket)) AS bucket, sum(bytes) AS load) AS joint"
    )
    max_load_col = expr(
        "sqrt(sum(bytes * aggregate(own.load, 0D, (total, load) -> total + load))) AS affordable"
    )
    buckets_expr = f"inline(if(joint.load <= greatest(affordable, {BLOCK_BYTES}), array(joint), own))"
    merged_buckets_df = aggregate_for_skew_join(
        leader_members_df, "leader", merged_bucket_col, max_load_col
    )
    return leader_members_df.join(merged_buckets_df, "leader", "left").selectExpr(
        "doc_id", "bytes", "leader", buckets_expr
    )


def _explode_shingles(
    matching: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 18):
        shingles = Shingles.of(batch["text"], matching.shingle_words)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(shingles.first))
        normalized_weights = (
            shingles.weights / np.bincount(doc_indices, shingles.weights)[doc_indices]
        )
        doc_columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", "bytes")
        }
        yield pa.record_batch(
            doc_columns
            | {"bucket": shingles.elements.view(np.int64), "share": normalized_weights}
        )


def _bucket_by_rarest_shingles(
    docs_df: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    """Assign each ``doc_id`` a ``bucket`` for every shingle that could be the rarest it shares with a near duplicate.

    Similarity is at most the fraction of either text's weight that is in shared shingles. The rarest shared shingle
    and all more frequent shingles must therefore make up at least the threshold fraction of each text's weight.
    """
    schema = "doc_id long, bytes int, bucket long, share double"
    shingles_df = stage(
        docs_df.mapInArrow(partial(_explode_shingles, matching), schema)
    )
    shared_shingles_df = stage(
        shingles_df.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "bucket")
    ranked_df = lookup_join(shingles_df, shared_shingles_df, "bucket").withColumn(
        "held", F.sum("share").over(frequency_window)
    )
    return stage(
        ranked_df.filter(col("held") >= matching.threshold - 1e-6).select(
            "doc_id", "bytes", "bucket"
        )
    )


def _verify_places(
    texts: DataFrame, places: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    return _verify_candidates(
        texts.join(places.hint("shuffle_hash"), "doc_id"), matching
    )


@dataclass(frozen=True)
class _Blocks:
    """Results of within-block verification.

    ``members`` holds the members of multi-block buckets, ``within`` the edges found inside blocks, and ``strays`` the
    members not connected to their leader. ``grids`` gives each bucket's number of blocks of unmatched members as ``rows``.
    """

    members: DataFrame
    within: DataFrame
    strays: DataFrame
    grids: DataFrame

    @classmethod
    def verified(
        cls, texts: DataFrame, members_df: DataFrame, matching: NearDedupConfig
    ) -> "_Blocks":
        tiles_expr = f"explode(if(doc_id = leader, sequence(0, blocks - 1), array({_OWN_BLOCK}))) AS tile"
        assignments_df = members_df.selectExpr(
            "doc_id", "bucket", tiles_expr, "doc_id = leader AS leads"
        )
        edges_df = stage(_verify_places(texts, assignments_df, matching))
        multi_block_df = members_df.filter("blocks > 1")
        unmatched_df = stage(
            multi_block_df.join(edges_df.hint("merge"), ["bucket", "doc_id"]).filter(
                "root != leader"
            )
        )
        grids_df = stage(
            unmatched_df.groupBy("bucket").agg(
                ceil(F.sum("bytes") / BLOCK_BYTES).alias("rows")
            )
        )
        return cls(
            multi_block_df, edges_df.select("doc_id", "root"), unmatched_df, grids_df
        )

    def places_across(self, grids_df: DataFrame) -> DataFrame:
        """Return tile assignments that compare the unmatched members of each given bucket against all of its blocks."""
        row_tiles_expr = "transform(sequence(0, blocks - 1), block -> pmod(xxhash64(doc_id), rows) * blocks + block)"
        column_tiles_expr = (
            f"transform(sequence(0, rows - 1), row -> row * blocks + {_OWN_BLOCK})"
        )
        assignment_dfs = [
            df.join(grids_df.hint("merge"), "bucket").selectExpr(
                "doc_id", "bucket", f"explode({tiles_expr}) AS tile"
            )
            for df, tiles_expr in (
                (self.strays, row_tiles_expr),
                (self.members, column_tiles_expr),
            )
        ]
        return DataFrame.union(*assignment_dfs).withColumn("leads", lit(False))


def _regrouped(
    texts: DataFrame, blocks: _Blocks, matching: NearDedupConfig
) -> DataFrame | None:
    """Rebucket the members of buckets with many unmatched texts. Return None unless this leaves less text to verify."""
    oversized_df = blocks.members.join(
        blocks.grids.filter(col("rows") > STRAY_BLOCKS).hint("merge"), "bucket"
    )
    doc_costs_df = stage(
        oversized_df.groupBy("doc_id", "bytes").agg(
            F.sum(2 * col("rows") * col("bytes")).alias("load")
        )
    )
    members_df = _get_bucket_members(
        _bucket_by_rarest_shingles(
            corpus.join_on_doc_id(texts, doc_costs_df.drop("load")), matching
        )
    )
    is_cheaper = (members_df.agg(F.sum("bytes")).first()[0] or 0) < doc_costs_df.agg(
        F.sum("load")
    ).first()[0]
    return members_df if is_cheaper else None


def _find_duplicate_edges(
    docs_df: DataFrame, members_df: DataFrame, matching: NearDedupConfig
) -> DataFrame:
    """Return verified edges that connect all transitively similar members of each bucket."""
    texts_df = stage(
        corpus.join_on_doc_id(docs_df, members_df.select("doc_id").distinct())
    )
    blocks = _Blocks.verified(texts_df, members_df, matching)
    max_grid_rows = blocks.grids.agg(F.max("rows")).first()[0]
    if max_grid_rows is None:
        return blocks.within
    edges_df = blocks.within
    assignments_df = blocks.places_across(blocks.grids)
    if (
        max_grid_rows > STRAY_BLOCKS
        and (rebucketed_df := _regrouped(texts_df, blocks, matching)) is not None
    ):
        refined_blocks = _Blocks.verified(texts_df, rebucketed_df, matching)
        assignments_df = blocks.places_across(
            blocks.grids.filter(col("rows") <= STRAY_BLOCKS)
        )
        edges_df = edges_df.union(refined_blocks.within)
        assignments_df = assignments_df.union(
            refined_blocks.places_across(refined_blocks.grids)
        )
    return edges_df.union(
        _verify_places(texts_df, assignments_df, matching).select("doc_id", "root")
    )


def find_duplicate_clusters(
    docs_df: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the lowest id in its connected component of near duplicates.

    Texts are near duplicates if the probability Jaccard similarity of their count-weighted word shingles is greater
    than or equal to the threshold. Case and whitespace type are ignored. A text shorter than one shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster.

    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, extra columns are ignored
    regardless of name, and empty input produces no rows.
    """
    docs_df = corpus.texts(docs_df)
    sized_docs_df = docs_df.withColumn(
        "bytes", greatest(octet_length("text"), lit(_LEAST_BYTES))
    )
    schema = "doc_id long, bytes int, digest binary, buckets array<long>"
    signatures_df = stage(
        sized_docs_df.mapInArrow(partial(_compute_minhash_batches, matching), schema)
    )
    grouped_by_digest = signatures_df.groupBy("digest")
    representatives_df = grouped_by_digest.agg(
        F.min(struct("doc_id", "bytes", "buckets")).alias("first")
    )
    entries_df = representatives_df.select(
        "first.doc_id", "first.bytes", explode("first.buckets").alias("bucket")
    )

    components_df = find_connected_components(
        _find_duplicate_edges(docs_df, _get_bucket_members(entries_df), matching)
    )
    clusters_df = grouped_by_digest.agg(F.min("doc_id").alias("node")).join(
        components_df.hint("merge"), "node", "left"
    )
    return signatures_df.join(clusters_df.hint("merge"), "digest").selectExpr(
        "doc_id", "coalesce(root, node) AS class_id"
    )
