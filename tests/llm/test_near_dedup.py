"""Test near-duplicate clusters against an all-pairs comparison, and ProbMinHash signatures against their definition."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.llm import near_dedup, prob_minhash
from starsift.llm.components import find_connected_components
from starsift.llm.prob_minhash import Shingles
from starsift.llm.staging import aggregate_for_skew_join
from tests.llm import corpora


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> Fraction:
    pair_counts = Counter((x[key], y[key]) for key in x | y)
    return sum(
        Fraction(
            count * a * b,
            sum(
                other_count * max(c * b, d * a)
                for (c, d), other_count in pair_counts.items()
            ),
        )
        for (a, b), count in pair_counts.items()
        if a and b
    )


def roots_of(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_clusters(texts: dict) -> dict[int, int]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    pairs = [
        pair
        for pair in itertools.combinations(bags, 2)
        if not bags[pair[0]].keys().isdisjoint(bags[pair[1]])
    ]
    return roots_of(
        texts,
        [
            (a, b)
            for a, b in pairs
            if reference_probability_jaccard(bags[a], bags[b]) >= Fraction(4, 5)
        ],
    )


def get_cluster_ids(spark, texts: dict) -> dict[int, int]:
    rows_by_id = corpora.index_by_doc_id(
        near_dedup.find_duplicate_clusters(corpora.make_documents_df(spark, texts))
    )
    return {doc_id: row["class_id"] for doc_id, row in rows_by_id.items()}


@pytest.fixture(scope="module")
def weighted_texts() -> list[str]:
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(1, 60)))
        for _ in range(12)
    ]


def test_similarity_matches_reference_and_respects_upper_bound(weighted_texts):
    bags = Shingles.of(pa.array(weighted_texts), 1).bags()
    bounds = prob_minhash.compute_similarity_upper_bounds(bags)
    for i, j in itertools.combinations(range(len(bags)), 2):
        expected = float(
            reference_probability_jaccard(
                count_shingles(weighted_texts[i], 1),
                count_shingles(weighted_texts[j], 1),
            )
        )
        assert prob_minhash.probability_jaccard(bags[i], bags[j]) == pytest.approx(
            expected
        )
        assert bounds[i, j] >= expected


def test_register_collision_rate_matches_similarity(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 1)
    signatures = prob_minhash.compute_signatures(shingles, 4096)
    bags = shingles.bags()
    for i, j in itertools.combinations(range(len(bags)), 2):
        expected = prob_minhash.probability_jaccard(bags[i], bags[j])
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.035
        )


def test_early_stopping_does_not_change_signatures(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 2)
    for signature, (elements, weights) in zip(
        prob_minhash.compute_signatures(shingles, 16), shingles.bags()
    ):
        gaps, registers = prob_minhash.draw_arrivals(elements, 0, 400, 16)
        times = np.cumsum(gaps, axis=1) / weights[:, None]
        min_indices = [
            np.where(registers == register, times, np.inf).min(axis=1).argmin()
            for register in range(16)
        ]
        assert signature.tolist() == elements[min_indices].tolist()


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    texts = corpora.generate_overlapping_texts(2, 30)
    variant = corpora.generate_text(rng, 120)
    for doc_id in rng.sample(range(6000, 6100), 12):
        texts[doc_id] = variant = corpora.replace_random_words(rng, variant, 2)
    words = [f"w{n}" for n in range(14)]
    texts |= {
        7000: " ".join(words),
        7001: " ".join(words[:12]).upper(),
        7002: " ".join(words[3:]),
        7003: "One",
    }
    cluster_ids = get_cluster_ids(spark, texts)
    assert cluster_ids == brute_force_clusters(texts)
    assert (cluster_ids[7001], cluster_ids[7002]) == (7000, 7002)


def test_splitting_buckets_into_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 6 * 4096)
    rng = random.Random(3)
    original = corpora.generate_text(rng, 150)
    variants = [
        corpora.replace_random_words(rng, original, rng.choice([1, 5]))
        for _ in range(50)
    ]
    texts = dict(
        enumerate(
            variants
            + [corpora.replace_random_words(rng, variant, 1) for variant in variants]
            + [original] * 20
        )
    )
    expected = brute_force_clusters(texts)
    assert (
        get_cluster_ids(spark, texts) == expected
        and 10 < len(set(expected.values())) < 40
    )


def test_large_cluster_is_not_shuffled_once_per_band(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 50 * 4096)
    original_verify = near_dedup._verify_places
    shuffled_counts = []

    def verify_spy(texts_df, assignments_df, match_config):
        shuffled_counts.append(assignments_df.count())
        return original_verify(texts_df, assignments_df, match_config)

    monkeypatch.setattr(near_dedup, "_verify_places", verify_spy)
    rng = random.Random(6)
    original = corpora.generate_text(rng, 400)
    texts = {
        doc_id: corpora.replace_random_words(rng, original, 2) for doc_id in range(400)
    }
    assert get_cluster_ids(spark, texts) == dict.fromkeys(texts, 0)
    assert sum(shuffled_counts) < 5 * len(texts)


def test_buckets_sharing_only_their_representative_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4)
    buckets = {
        1: [0, *range(10, 20)],
        2: [0, *range(20, 30)],
        3: range(40, 50),
        4: range(41, 51),
    }
    entries = [
        (doc_id, 1, bucket) for bucket, doc_ids in buckets.items() for doc_id in doc_ids
    ]
    members_df = near_dedup._get_bucket_members(
        spark.createDataFrame(entries, "doc_id long, bytes int, bucket long")
    )
    assert sorted(members_df.select("bucket", "doc_id", "blocks").collect()) == [
        (bucket, doc_id, 3)
        for bucket in (1, 2, 3)
        for doc_id in (buckets | {3: range(40, 51)})[bucket]
    ]


def test_rebucketing_texts_that_share_only_boilerplate_preserves_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4 * 4096)
    original_regroup = near_dedup._regrouped
    regrouped_dfs = []

    def regroup_spy(*args):
        regrouped_dfs.append(original_regroup(*args))
        return regrouped_dfs[-1]

    monkeypatch.setattr(near_dedup, "_regrouped", regroup_spy)
    rng = random.Random(5)
    boilerplate = corpora.generate_text(rng, 100)
    texts = {
        i: f"{boilerplate} own{i} {corpora.generate_text(rng, 30)}" for i in range(90)
    }
    texts |= {
        100 + i: corpora.replace_random_words(rng, texts[i], 1) for i in range(10)
    }
    texts |= {
        200 + i: f"{boilerplate} {corpora.generate_text(rng, 3 * i)}"
        for i in range(1, 9)
    }
    expected = brute_force_clusters(texts)
    assert (
        get_cluster_ids(spark, texts) == expected
        and 85 < len(set(expected.values())) < 100
    )
    assert {row.doc_id for row in regrouped_dfs[0].collect()}.isdisjoint(range(10, 90))


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(4)
    random_nodes = rng.sample(range(100), 40)
    edges = [
        *itertools.pairwise(random_nodes),
        *itertools.pairwise(range(100, 140)),
        *[(n, 300) for n in range(200, 240)],
    ]
    expected = roots_of({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        spark.createDataFrame([*edges, (7, 7), edges[0]], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_joining_aggregate_back_splits_skewed_partition(spark, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, 1) AS key"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "key", F.count("*").alias("size")), "key"
    )
    assert Counter(row.size for row in joined_df.collect()) == {1: 500, 49_500: 49_500}
    assert (
        "SortMergeJoin(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
