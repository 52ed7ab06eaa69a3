"""Test fingerprints against a reference implementation, and similarity estimates against the exact Jaccard index."""

import random
import statistics
import struct

import pytest
import xxhash

from starsift.llm.fingerprints import (
    Fingerprinter,
    fingerprint_to_hex,
    fingerprint_documents,
)
from tests.llm import corpora


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_fingerprint(text: str | None, bins: int, bits: int) -> str:
    def hash_ints(*numbers: int) -> int:
        return spark_hash(*[struct.pack("<i", number) for number in numbers])

    words = (text or "").lower().encode().split()
    min_hashes = {}
    for value in sorted(
        spark_hash(*words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ):
        min_hashes.setdefault(value * bins >> 64, value)
    values = []
    for bin_id in range(bins):
        probes = [
            bin_id,
            *[hash_ints(bin_id, -attempt) % bins for attempt in range(1, 9)],
        ]
        probes += sorted(
            min_hashes,
            key=lambda other_bin: (hash_ints(bin_id, other_bin) + 2**31) % 2**32,
        )
        source_bin = next(probe for probe in probes if probe in min_hashes)
        values.append(
            spark_hash(
                struct.pack("<Q", min_hashes[source_bin]), struct.pack("<i", bin_id)
            )
            % 2**bits
        )
    groups = [
        values[start : start + 64 // bits] for start in range(0, bins, 64 // bits)
    ]
    return "".join(
        f"{sum(value << slot * bits for slot, value in enumerate(group)):016x}"
        for group in groups
    )


@pytest.mark.parametrize("bins, bits", [(128, 8), (64, 1)])
def test_fingerprints_match_reference_implementation(spark, bins, bits):
    texts = corpora.generate_overlapping_texts(1, 12)
    fingerprints_df = fingerprint_documents(
        corpora.make_documents_df(spark, texts), Fingerprinter(bins, bits)
    )
    assert dict(
        fingerprints_df.select("doc_id", fingerprint_to_hex("fingerprint")).collect()
    ) == {
        doc_id: reference_fingerprint(text, bins, bits)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("bits, length", [(8, 404), (1, 404), (2, 24)])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, length):
    rng, pairs = random.Random(bits), []
    for _ in range(150):
        words = [str(rng.random()) for _ in range(length + (length - 4) // 4)]
        pairs.append((" ".join(words[:length]), " ".join(words[-length:])))
    fingerprinter = Fingerprinter(bits=bits)
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *[fingerprinter.fingerprint(name).alias(name) for name in pairs_df.columns]
    )
    rows = fingerprints_df.select(
        fingerprinter.likeness("one", "other"), fingerprinter.likeness("one", "one")
    ).collect()
    estimates, self_similarities = zip(*rows)
    assert statistics.mean(estimates) == pytest.approx(0.6, abs=0.02)
    assert statistics.stdev(estimates) < 0.09 and set(self_similarities) == {1.0}


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
