"""A hierarchical Pitman-Yor bigram language model, trained on all tokens by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens that
follow it. Each table contributes one customer to a root restaurant shared by all contexts. The root's base distribution
is uniform over the vocabulary plus one unknown word. With c customers and t tables, a restaurant predicts

    P(w) = (c_w - d * t_w + (s + d * t) * P_parent(w)) / (s + c),

and a token's probability is the mean of this over several sampled seating arrangements (see ``seating``).

Only a bounded list of word ranks is broadcast. Bigrams are partitioned into *cells* (see ``word_pairs``), which are
bucketed once and never shuffled during sampling. Each word is assigned to a *home* shard. In each sweep, the cells
resample their bigrams' table counts and emit per-word totals. The home shards aggregate these, resample the root, and
return the weights for the next sweep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from starsift.errors import InputError
from starsift.llm import corpus, parcels, seating, word_pairs
from starsift.llm.arrays import find_sorted_indices, mix64, runs
from starsift.llm.parcels import ShardInbox, Records
from starsift.llm.staging import (
    compute_bucket_count,
    eager_shuffle_cleanup,
    stage,
    compute_task_count,
)
from starsift.sources.bucketed import read_bucketed, write_bucketed
from starsift.workspace import new_run_dir

CELL_BYTES = 6 << 20
CELLS_PER_BUCKET = 4

# To limit skew, cells with more bigram occurrences than this are replicated for scoring.
# Each replica handles a subset of the documents.
TOKENS_PER_COPY = 1_500_000

# Log probabilities are rounded to this many fractional bits, so their sums compress well and are exact in any order.
_MODEL_BITS = 26
_UNIGRAM_BITS = 36

_SUMS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram": pa.float64(),
        "log": pa.float64(),
    }
)


@dataclass(frozen=True)
class SamplingConfig:
    """Pitman-Yor hyperparameters for the context and root restaurants, and Gibbs sampler settings."""

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and 0 < self.root_discount < 1
            and min(self.strength, self.root_strength) > 0
        ):
            raise InputError(
                "Discounts must lie between 0 and 1, and strengths above 0."
            )
        if self.burn_in < 0 or self.samples < 1:
            raise InputError("At least one seating must be sampled.")

    @property
    def kept_sweeps(self) -> range:
        """The post-burn-in sweeps whose samples are averaged. Sweep 0 only initializes one table per bigram."""
        return range(self.burn_in + 1, self.burn_in + self.samples + 1)


@dataclass(frozen=True)
class RootTotals:
    """Word, customer and table counts of the root restaurant after a sweep."""

    words: int = 0
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class _GibbsSweep:
    """A single Gibbs sweep. Its draws depend only on the seed and shard, so task retries are deterministic."""

    sampling: SamplingConfig
    cells: int
    number: int
    before: RootTotals

    def _rng(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.sampling.seed, self.number, *stream_ids])

    def reseat_pairs(self, cell: ShardInbox) -> Iterator[pa.RecordBatch]:
        words, bigrams = _read_cell(cell)
        tables = np.ones(parcels.size(bigrams), np.int64)
        if weights := cell.all("weights"):
            weights = _restore_request_order(weights)
            repeated = np.flatnonzero(bigrams["customers"] > 1)
            rates = weights["openness"][bigrams["context"][repeated]] * weights["mass"][
                bigrams["dish"][repeated]
            ].astype(float)
            rates /= self.sampling.root_strength + self.before.customers
            rng = self._rng(1, cell.shard)
            tables[repeated] = seating.draw_table_counts(
                bigrams["customers"][repeated], rates, self.sampling.discount, rng
            )
        if self.number in self.sampling.kept_sweeps:
            yield parcels.build_message(
                cell.shard, f"tables {self.number}", {"tables": tables}
            )
        partial_counts = _build_lookup_requests(cell.shard, words) | {
            "count": _sum_by(bigrams["dish"], bigrams["customers"], len(words)),
            "own_tables": _sum_by(bigrams["context"], tables, len(words)),
            "root_customers": _sum_by(bigrams["dish"], tables, len(words)),
        }
        yield parcels.partition_records(words % self.cells, "report", partial_counts)

    def reseat_root(self, inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
        yield from inbox.unopened(f"tables {self.number}")
        if not (partial_counts := inbox.all("report")):
            return
        words, word_indices = np.unique(partial_counts["word"], return_inverse=True)
        count_cols = ("count", "own_tables", "root_customers")
        totals = {
            name: _sum_by(word_indices, partial_counts[name], len(words))
            for name in count_cols
        }
        rng = self._rng(2, inbox.shard)
        customers = totals["root_customers"]
        discount = self.sampling.root_discount
        strength = self.sampling.root_strength
        tables, base_mass = np.ones_like(customers), 0.0
        if self.number:
            uniform_prob = 1 / (self.before.words + 1)
            new_table_factor = seating.draw_new_table_factor(
                self.before.tables, discount, strength, self._rng(3)
            )
            tables = seating.draw_table_counts(
                customers, new_table_factor * uniform_prob, discount, rng
            )
            base_mass = (strength + discount * self.before.tables) * uniform_prob

        # Sampling the root distribution explicitly makes the contexts independent, so the sweep can run in parallel.
        mass = rng.standard_gamma(customers - discount * tables + base_mass)
        new_table_factor = seating.draw_new_table_factor(
            totals["own_tables"], self.sampling.discount, self.sampling.strength, rng
        )
        weights = {
            "mass": mass.astype(np.float32),
            "openness": new_table_factor.astype(np.float32),
        }
        if self.number < self.sampling.kept_sweeps[-1]:
            yield _build_lookup_responses(
                partial_counts, "weights", parcels.select(weights, word_indices)
            )
        if self.number in self.sampling.kept_sweeps:
            yield parcels.build_message(
                inbox.shard,
                f"words {self.number}",
                {"word": words, "root_tables": tables} | totals,
            )
        for name, total in (
            ("words", len(words)),
            ("customers", customers.sum()),
            ("tables", tables.sum()),
        ):
            yield parcels.build_message(inbox.shard, f"root {name}", {}, weight=total)


def _sum_by(places: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(places, values, length).astype(np.int64)


def _build_lookup_requests(asker: int, words: np.ndarray) -> Records:
    indices = np.arange(len(words), dtype=np.int32)
    return {"word": words, "asker": np.full_like(indices, asker), "place": indices}


def _build_lookup_responses(
    requests: Records, kind: str, values: Records
) -> pa.RecordBatch:
    return parcels.partition_records(
        requests["asker"], kind, {"place": requests["place"]} | values
    )


def _restore_request_order(responses: Records) -> Records:
    """Sort the lookup responses from all home shards into the original request order."""
    return parcels.select(responses, np.argsort(responses["place"]))


def _emit_bigrams(
    ranked: Broadcast, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in word_pairs.iter_bigram_chunks(ranked.value, batches):
        keys = np.sort(chunk.contexts.astype(np.int64) << 32 | chunk.dishes)
        starts, counts = runs(keys)
        keys = keys[starts]
        cell_ids, bigrams = word_pairs.encode_cell_bigrams(
            chunk.codes[keys >> 32], chunk.codes[keys & 0xFFFFFFFF], cells
        )
        yield parcels.partition_records(
            cell_ids, "counts", bigrams | {"customers": counts.astype(np.int32)}
        )


def _build_cell(cells: int, cell: ShardInbox) -> Iterator[pa.RecordBatch]:
    """Build a cell's sorted vocabulary and sorted bigram keys, which index into it. Both are delta-encoded."""
    partial_counts = cell.all("counts")
    word_indices, words = pd.factorize(
        np.concatenate(
            word_pairs.decode_cell_bigrams(partial_counts, cell.shard, cells)
        ),
        sort=True,
    )
    contexts, targets = np.split(word_indices, 2)
    keys, bigram_indices = np.unique(
        contexts * len(words) + targets, return_inverse=True
    )
    counts = _sum_by(bigram_indices, partial_counts["customers"], len(keys))
    yield parcels.build_message(
        cell.shard, "vocabulary", {"step": np.diff(words, prepend=0)}
    )
    encoded_bigrams = {"step": np.diff(keys, prepend=0), "customers": counts}
    yield parcels.build_message(
        cell.shard, "pairs", encoded_bigrams, weight=counts.sum()
    )


def _read_cell(cell: ShardInbox) -> tuple[np.ndarray, Records]:
    empty = dict.fromkeys(["step", "customers"], np.zeros(0, np.int64))
    words = np.cumsum((cell.all("vocabulary") or empty)["step"])
    bigrams = cell.all("pairs") or empty
    keys = np.cumsum(bigrams["step"])
    contexts = keys // max(len(words), 1)
    targets = keys - contexts * len(words)
    return words, {
        "key": keys,
        "context": contexts,
        "dish": targets,
        "customers": bigrams["customers"],
    }


def _hash_partition_ids(
    doc_ids: np.ndarray, num_partitions: np.ndarray | int
) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).view(np.int64) % num_partitions


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits) / 2.0**bits


def _aggregate_doc_scores(delivery: ShardInbox) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums from all cells into one row per document."""
    partial_sums = delivery.all("sums")
    doc_indices, doc_ids = pd.factorize(partial_sums.pop("doc_id"))
    totals = [
        np.bincount(doc_indices, values).astype(values.dtype)
        for values in partial_sums.values()
    ]
    yield pa.record_batch([doc_ids, *totals], schema=_SUMS)


@dataclass(frozen=True)
class _Scorer:
    """State and task functions for scoring texts. Replica k of cell i is shard ``k * cells + i``."""

    sampling: SamplingConfig
    cells: int
    ranked: Broadcast
    copies: dict[int, int]
    tokens: int
    roots: dict[int, RootTotals]

    def send_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        replica_counts = np.ones(self.cells, np.int32)
        replica_counts[list(self.copies)] = list(self.copies.values())
        for chunk in word_pairs.iter_bigram_chunks(self.ranked.value, batches):
            shards, bigrams = word_pairs.encode_cell_bigrams(
                chunk.codes[chunk.contexts], chunk.codes[chunk.dishes], self.cells
            )
            doc_ids = np.repeat(chunk.doc_ids, chunk.lengths)
            skewed = np.flatnonzero(replica_counts[shards] > 1)
            shards[skewed] += (
                _hash_partition_ids(doc_ids[skewed], replica_counts[shards[skewed]])
                * self.cells
            )
            yield parcels.partition_records(
                shards, "tokens", bigrams | {"doc_id": doc_ids}
            )

    def _words_of(self, tokens: Records, shard: int) -> np.ndarray:
        return np.concatenate(
            word_pairs.decode_cell_bigrams(tokens, shard % self.cells, self.cells)
        )

    def ask(self, cell: ShardInbox) -> Iterator[pa.RecordBatch]:
        words = np.sort(pd.unique(self._words_of(cell.all("tokens"), cell.shard)))
        yield parcels.partition_records(
            words % self.cells, "request", _build_lookup_requests(cell.shard, words)
        )

    def answer(self, inbox: ShardInbox) -> Iterator[pa.RecordBatch]:
        if not (requests := inbox.all("request")):
            return
        stat_cols = ("count", "own_tables", "root_customers", "root_tables")
        empty = dict.fromkeys(["word", *stat_cols], np.zeros(0, np.int64))
        samples = {sweep: inbox.all(f"words {sweep}") or empty for sweep in self.roots}
        vocab = next(iter(samples.values()))
        word_stats = {"count": vocab["count"]}
        word_stats |= {
            f"{name} {sweep}": sample[name]
            for sweep, sample in samples.items()
            for name in stat_cols[1:]
        }
        # Out-of-vocabulary words get index -1, which selects the appended zero.
        indices = find_sorted_indices(vocab["word"], requests["word"])
        yield _build_lookup_responses(
            requests,
            "facts",
            {
                name: np.append(values, 0)[indices]
                for name, values in word_stats.items()
            },
        )

    def score(self, cell: ShardInbox) -> Iterator[pa.RecordBatch]:
        if not (tokens := cell.all("tokens")):
            return
        word_indices, words = pd.factorize(
            self._words_of(tokens, cell.shard), sort=True
        )
        doc_indices, doc_ids = pd.factorize(tokens["doc_id"])
        tokens.clear()
        contexts, targets = np.split(word_indices, 2)
        word_stats = _restore_request_order(cell.all("facts"))

        # The mean over samples decomposes into the discounted bigram count plus a backoff term from the root.
        sampling = self.sampling
        vocab_size = next(iter(self.roots.values())).words
        masses = self._own_masses(cell, words, contexts, targets)
        for sweep, root in self.roots.items():
            base_mass = (
                sampling.root_strength + sampling.root_discount * root.tables
            ) / (vocab_size + 1)
            root_mass = (
                word_stats[f"root_customers {sweep}"]
                - sampling.root_discount * word_stats[f"root_tables {sweep}"]
            )
            parent_probs = (root_mass + base_mass) / (
                sampling.root_strength + root.customers
            )
            backoff = (
                sampling.strength
                + sampling.discount * word_stats[f"own_tables {sweep}"]
            ) / len(self.roots)
            masses += backoff[contexts] * parent_probs[targets]
        # Every token has a successor, so a word's count is also the number of customers in its restaurant.
        log_probs = _quantize(
            np.log10(masses / (sampling.strength + word_stats["count"])[contexts]),
            _MODEL_BITS,
        )
        unigram_log_probs = _quantize(
            np.log10((word_stats["count"] + 1) / (self.tokens + vocab_size + 1)),
            _UNIGRAM_BITS,
        )[targets]
        known_counts = _sum_by(
            doc_indices, (word_stats["count"] > 0)[targets], len(doc_ids)
        )
        sums = [
            doc_ids,
            np.bincount(doc_indices),
            known_counts,
            np.bincount(doc_indices, unigram_log_probs),
            np.bincount(doc_indices, log_probs),
        ]
        yield parcels.partition_records(
            _hash_partition_ids(doc_ids, self.cells),
            "sums",
            dict(zip(_SUMS.names, sums)),
        )

    def _own_masses(
        self,
        cell: ShardInbox,
        words: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return each token's discounted bigram count (``c_w - d * t_w``), averaged over the samples."""
        vocab, bigrams = _read_cell(cell)
        if not len(vocab):
            return np.zeros(len(targets))
        mean_tables = sum(
            cell.all(f"tables {sweep}")["tables"] for sweep in self.roots
        ) / len(self.roots)
        vocab_indices = find_sorted_indices(vocab, words)
        contexts = vocab_indices[contexts]
        targets = vocab_indices[targets]
        keys = np.where(
            (contexts >= 0) & (targets >= 0), contexts * len(vocab) + targets, -1
        )
        discounted_counts = np.append(
            bigrams["customers"] - self.sampling.discount * mean_tables, 0
        )
        order = np.argsort(keys)
        masses = np.empty(len(keys))
        masses[order] = discounted_counts[
            find_sorted_indices(bigrams["key"], keys[order])
        ]
        return masses


class PitmanYorModel:
    """A trained Pitman-Yor bigram model. Its data is stored in the session's shared directory."""

    def __init__(self, scorer: _Scorer, cells: DataFrame, word_stats: DataFrame):
        self._scorer = scorer
        self._cells = cells
        self._homes = word_stats

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self._scorer.tokens

    @classmethod
    def train(
        cls, docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> "PitmanYorModel":
        """Train on every token in the documents, without deduplicating identical texts.

        Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. A null or empty
        text yields only that token. With no documents, the vocabulary is just the unknown word, with probability 1.
        """
        docs = corpus.texts(docs)
        spark = docs.sparkSession
        path = new_run_dir(docs.sparkSession)
        num_shards = CELLS_PER_BUCKET * compute_task_count(
            spark, corpus.count_text_bytes(docs), CELL_BYTES * CELLS_PER_BUCKET
        )
        num_buckets = compute_bucket_count(spark, num_shards, CELLS_PER_BUCKET)
        ranked_words = spark.sparkContext.broadcast(
            word_pairs.rank_words(docs, num_shards)
        )
        counts = parcels.map_and_route(
            partial(_emit_bigrams, ranked_words, num_shards),
            docs,
            num_shards,
            parcels.summed,
        )
        counts = counts.repartition(num_buckets, "shard")
        with eager_shuffle_cleanup(spark):
            write_bucketed(
                parcels.map_shards(counts, partial(_build_cell, num_shards)),
                path,
                "shard",
                num_buckets,
            )
        cells = read_bucketed(spark, path, parcels.PARCELS, "shard", num_buckets)

        weights = None
        root = RootTotals()
        roots = {}
        states = []
        for sweep_index in range(sampling.kept_sweeps.stop):
            sweep = _GibbsSweep(sampling, num_shards, sweep_index, root)
            if weights is None:
                partial_counts = parcels.map_shards(cells, sweep.reseat_pairs)
            else:
                partial_counts = parcels.cogroup_shards(
                    cells, weights, sweep.reseat_pairs
                )
            state = stage(
                parcels.map_shards(
                    parcels.route_messages(partial_counts, num_shards),
                    sweep.reseat_root,
                )
            )
            weights = parcels.route_messages(
                state.where("kind LIKE 'weights%'"), num_shards
            )
            totals = (
                state.where("kind LIKE 'root %'")
                .groupBy(expr("substr(kind, 6)"))
                .sum("weight")
            )
            root = RootTotals(**dict(totals.collect()))
            if sweep_index in sampling.kept_sweeps:
                roots[sweep_index] = root
                states.append(state)

        bigrams = cells.where("kind = 'pairs'")
        skewed_cells = bigrams.selectExpr(
            "shard", f"ceil(weight / {TOKENS_PER_COPY}) AS copies"
        ).where("copies > 1")
        num_tokens = bigrams.agg(F.sum("weight")).first()[0] or 0
        samples = reduce(DataFrame.union, states)
        scorer = _Scorer(
            sampling,
            num_shards,
            ranked_words,
            dict(skewed_cells.collect()),
            num_tokens,
            roots,
        )
        return cls(
            scorer,
            cells.union(samples.where("kind LIKE 'tables %'")),
            samples.where("kind LIKE 'words %'"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``log10_probability``, ``perplexity``, ``n_tokens`` and in-vocabulary ``n_known``.

        ``unigram_log10_probability`` is a baseline from a unigram model with add-one smoothing.

        Texts are never truncated. Documents with a null id are dropped and the rest are deduplicated by id. Other
        columns are ignored regardless of name, and empty input returns no rows.
        """
        scorer, spark = self._scorer, docs.sparkSession
        num_shards = scorer.cells * max(scorer.copies.values(), default=1)
        tokens = parcels.map_and_route(
            scorer.send_tokens, corpus.texts(docs), num_shards
        )
        tokens = tokens.repartition(
            compute_bucket_count(spark, scorer.cells, CELLS_PER_BUCKET), "shard"
        )
        requests = parcels.route_messages(
            parcels.map_shards(tokens, scorer.ask), scorer.cells
        )
        word_stats = parcels.route_messages(
            parcels.map_shards(requests.union(self._homes), scorer.answer), num_shards
        )

        replica_counts = broadcast(
            spark.createDataFrame(list(scorer.copies.items()), "shard int, copies int")
        )
        replica_shards_sql = f"explode(sequence(shard, shard + (coalesce(copies, 1) - 1) * {scorer.cells}, {scorer.cells}))"
        cells = (
            self._cells.join(replica_counts, "shard", "left")
            .withColumn("shard", expr(replica_shards_sql))
            .drop("copies")
        )
        sums = parcels.route_messages(
            parcels.cogroup_shards(tokens, cells.unionByName(word_stats), scorer.score),
            scorer.cells,
        )
        return parcels.map_shards(sums, _aggregate_doc_scores, _SUMS).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            "unigram AS unigram_log10_probability",
            "log AS log10_probability",
            "pow(10, -log / n_tokens) AS perplexity",
        )
