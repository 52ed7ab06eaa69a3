"""Toxicity scoring based on the clauses matched by a finite-state abuse grammar (see ``abuse_grammar``).

Each match contributes its pattern's grammar weight times the lexicon rate of its insult or verb. The sum over a
document's matches is its evidence, and a logistic regression on evidence and length converts that into a score.

The lexicon is seeded with common insults and learns additional words and stems, in any language, from labelled
documents. Rates are fitted with a noisy-OR model, in which each match can independently make the document toxic. A word
that only co-occurs with real insults, like those on a heavily duplicated toxic page, is explained away and pruned.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, least, lit, log, log1p, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import abuse_grammar as grammar
from starsift.llm import corpus
from starsift.llm.arrays import changes, concat_ranges
from starsift.llm.staging import stage
from starsift.llm.transducers import Transducer
from starsift.llm.words import Words, slice_batches
from starsift.sources.parquet import require_columns

# Maximum number of labelled documents used for training. The number of candidate terms is not capped.
MAX_EXAMPLES = 20_000

# Maximum number of (example, term) entries aggregated on the driver. Larger matrices are aggregated in Spark.
LOCAL_ENTRIES = 2_000_000

# Prefix lengths used for stems. A term is either a whole word or a prefix followed by "*".
STEM_LETTERS = (4, 5, 6, 7)

_KNOWN_RATES = dict.fromkeys(grammar.KNOWN_INSULTS, 1.0)
_KNOWN_RATES |= dict.fromkeys(grammar.WORD_CLASSES[grammar.VIOLENCE].split(), 0.25)

# Logistic coefficients of an untrained model: intercept, log-evidence slope and log-length slope.
_PLAIN_CURVE = (1.0, 3.0, 0.0)
_LEAST_EVIDENCE = 0.1
_USUAL_WORDS = 300

# Candidate term thresholds: the number of toxic examples containing the term, and its lift over clean examples.
_MIN_TOXIC_EXAMPLES = 2
_MIN_LIFT = 8

# Rates are smoothed towards their priors with this pseudo-count. Learnt terms below the minimum rate are pruned.
_PRIOR_MATCHES = 2.0
_LEAST_RATE = 0.05
_EM_STEPS = 200

_CLAUSE_ENDS = b".!?;\n"
_LETTERS = "a-z0-9À-\u1fff\u2040-\U0010ffff"
_TOKEN = re.compile(f'([{_LETTERS}]+)|([“„«]|"(?=[{_LETTERS}]))|([”»"])|,')

_MATCH = pa.struct(
    {
        "clause": pa.int32(),
        "pattern": pa.string(),
        "word": pa.string(),
        "weight": pa.float64(),
    }
    | {"terms": pa.list_(pa.string()), "rate": pa.float64()}
)
_MATCHED = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH)}
)
_TABULATED = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float64()),
    }
)


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms (whole words and stems) and the index of each term's source word."""
    terms = [words]
    word_indices = [np.arange(len(words))]
    word_lengths = pc.utf8_length(words).to_numpy()
    for stem_length in STEM_LETTERS:
        word_indices.append(np.flatnonzero(word_lengths >= stem_length))
        terms.append(
            pc.utf8_replace_slice(
                words.take(word_indices[-1]), stem_length, 2**31 - 1, "*"
            )
        )
    return pa.concat_arrays(terms), np.concatenate(word_indices)


@dataclass(frozen=True)
class _ClauseMatcher:
    """Applies the grammar to clauses that contain a lexicon term. Other clauses cannot match and are skipped."""

    rates: dict[str, float]
    machine: Transducer = field(default_factory=grammar.compile_grammar)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = pa.array(list(self.rates), pa.large_string())
        word_classes = {
            word: symbol
            for symbol, members in grammar.WORD_CLASSES.items()
            for word in members.split()
        }
        for batch in slice_batches(batches, 2 << 20):
            words = Words.of_letters(batch["text"])
            encoded = words.strings().dictionary_encode()
            terms, word_ids = _extract_terms(encoded.dictionary)
            hits = np.flatnonzero(
                pc.is_in(terms, lexicon).to_numpy(zero_copy_only=False)
            )
            word_terms = {}
            for word, term in zip(
                encoded.dictionary.take(word_ids[hits]).to_pylist(),
                terms.take(hits).to_pylist(),
            ):
                word_terms.setdefault(word, []).append(term)

            hit_offsets = words.starts[
                np.isin(encoded.indices.to_numpy(), word_ids[hits], kind="table")
            ]
            clause_ends = (
                np.flatnonzero(
                    np.logical_or.reduce([words.data == sep for sep in _CLAUSE_ENDS])
                )
                + 1
            )
            bounds = np.union1d(clause_ends, words.text_offsets)
            first_clauses = np.searchsorted(bounds, words.text_offsets)
            matches = [[] for _ in range(len(batch))]
            clause_ids = np.unique(np.searchsorted(bounds, hit_offsets, "right") - 1)
            for clause_id, row in zip(
                clause_ids, np.searchsorted(first_clauses, clause_ids, "right") - 1
            ):
                text = (
                    words.data[bounds[clause_id] : bounds[clause_id + 1]]
                    .tobytes()
                    .decode()
                )
                index_in_doc = int(clause_id - first_clauses[row])
                matches[row] += [
                    (index_in_doc, *match)
                    for match in self._parse(text, word_classes, word_terms)
                ]
            yield pa.record_batch(
                [batch["doc_id"], words.counts(), matches], schema=_MATCHED
            )

    def _parse(
        self,
        clause: str,
        word_classes: dict[str, str],
        word_terms: dict[str, list[str]],
    ) -> Iterator[tuple]:
        symbols, words, plain_run_length = [], [], 0
        for word, open_quote, close_quote in _TOKEN.findall(clause):
            if word:
                symbol = word_classes.get(word) or (
                    grammar.INSULT if word in word_terms else grammar.WORD
                )
            else:
                symbol = (
                    grammar.OPEN_QUOTE
                    if open_quote
                    else grammar.CLOSE_QUOTE if close_quote else grammar.PAUSE
                )
            # Skip plain words beyond the context window, since they cannot change the transducer's state.
            plain_run_length = plain_run_length + 1 if symbol == grammar.WORD else 0
            if plain_run_length <= grammar.CONTEXT_WINDOW + 1:
                symbols.append(symbol)
                words.append(word)
        for word, arc in zip(words, self.machine.best_path(symbols)):
            if arc.output in grammar.MATCH_SYMBOLS:
                terms = word_terms.get(word, [])
                yield arc.output.lower(), word, arc.weight, terms, sum(
                    self.rates[term] for term in terms
                )


def _match_clauses(texts: DataFrame, rates: dict[str, float]) -> DataFrame:
    matcher = _ClauseMatcher(rates)
    return texts.select("doc_id", "text").mapInArrow(
        lambda batches: matcher(batches), from_arrow_schema(_MATCHED)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term rates and the logistic coefficients that map evidence to a score. Defaults to the untrained model."""

    rates: dict[str, float] = field(default_factory=_KNOWN_RATES.copy)
    curve: tuple[float, float, float] = _PLAIN_CURVE

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Train on a deterministic random sample of at most ``max_examples`` labelled documents, up to half per class.

        ``labels`` must have ``doc_id`` and ``toxic``. Labels other than 0 and 1 and unknown ids are ignored; conflicts
        resolve to toxic. Identical texts are deduplicated. Returns the untrained model if either class is missing.
        """
        examples = _sample_labelled_examples(docs, labels, max_examples)
        counts = dict(examples.groupBy("toxic").count().collect())
        if len(counts) < 2:
            return cls()
        priors = (
            dict.fromkeys(
                _find_candidate_terms(examples, counts[True] / counts[False]), 0.0
            )
            | _KNOWN_RATES
        )
        return cls(*_fit_noisy_or(_Exposures.of(examples, list(priors)), priors))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score`` from 0 to 1, its ``evidence`` and the supporting ``matches``.

        Each match holds its zero-based clause index, pattern, word, lexicon terms and rate, and grammar weight.
        Scores depend only on the text. Null and empty texts have no evidence and, like any text without a match,
        score below 0.5.

        Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, extra columns are
        ignored regardless of name, and empty input produces no rows.
        """
        intercept, evidence_coef, length_coef = self.curve
        evidence = expr(
            "aggregate(matches, 0D, (total, match) -> total + match.weight * match.rate)"
        )
        matched = _match_clauses(corpus.texts(docs), self.rates).withColumn(
            "evidence", evidence
        )
        logit = intercept + evidence_coef * log(col("evidence") + _LEAST_EVIDENCE)
        logit += length_coef * log1p(col("n_words") / _USUAL_WORDS)
        logit = when(col("evidence") > 0, logit).otherwise(least(logit, lit(-1.0)))
        return matched.select(
            "doc_id", (1 / (1 + exp(-logit))).alias("score"), "evidence", "matches"
        )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples as ``doc_id``, ``text`` and ``toxic``. Only a bounded set of labelled ids is broadcast."""
    docs = corpus.texts(docs)
    labels = require_columns(labels, ["doc_id", "toxic"], "The labels table")
    labels = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "try_cast(toxic AS double) AS toxic"
    )
    labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    labels = stage(corpus.join_on_doc_id(docs.select("doc_id"), labels))
    class_samples = [
        labels.where(col("toxic") == toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for toxic in (False, True)
    ]
    sampled = docs.join(F.broadcast(DataFrame.union(*class_samples)), "doc_id")
    return stage(
        sampled.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean examples, per batch slice."""
    for batch in slice_batches(batches, 2 << 20):
        words = Words.of_letters(batch["text"])
        encoded = words.strings().dictionary_encode()
        pairs = np.unique(
            encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners()
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(encoded.dictionary) + 1))
        terms, word_ids = _extract_terms(encoded.dictionary)
        terms, lengths = terms.dictionary_encode(), np.diff(offsets)[word_ids]
        term_ids = np.repeat(terms.indices.to_numpy().astype(np.int64), lengths)
        pairs = np.sort(
            term_ids << 32
            | pairs[concat_ranges(offsets[word_ids], lengths)] & 0xFFFFFFFF
        )
        pairs = pairs[changes(pairs)]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs & 0xFFFFFFFF]
        counts = [
            np.bincount(pairs[mask] >> 32, minlength=len(terms.dictionary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [terms.dictionary.cast(pa.string()), *counts], ["term", "toxic", "clean"]
        )


def _find_candidate_terms(
    examples: DataFrame, toxic_to_clean_ratio: float
) -> list[str]:
    """Return the terms that occur in several toxic examples and rarely in clean ones."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift_margin = col("toxic") - _MIN_LIFT * toxic_to_clean_ratio * col("clean")
    candidates = totals.where((col("toxic") >= _MIN_TOXIC_EXAMPLES) & (lift_margin > 0))
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _extract_term_features(
    matcher: _ClauseMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse features per example: the matched term ids and the total grammar weight of each."""
    lexicon = pa.array(list(matcher.rates), pa.string())
    for batch in matcher(batches):
        matches = batch["matches"].flatten()
        match_indices = pc.list_parent_indices(matches.field("terms")).to_numpy()
        row_indices = pc.list_parent_indices(batch["matches"]).to_numpy()[match_indices]
        term_ids = pc.index_in(matches.field("terms").flatten(), lexicon).to_numpy()
        pairs, inverse = np.unique(row_indices << 32 | term_ids, return_inverse=True)
        weights = np.bincount(
            inverse, matches.field("weight").to_numpy()[match_indices]
        ).astype(np.float64)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (pairs.astype(np.int32), weights)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["n_words"], *list_columns], schema=_TABULATED
        )


def _compute_responsibility_scale(
    toxic: np.ndarray, evidence: np.ndarray, leak: float
) -> np.ndarray:
    return toxic / -np.expm1(-leak - evidence)


@dataclass(frozen=True)
class _Block:
    """A block of complete rows of the example-term matrix. ``toxic`` and all indices refer to the full sample."""

    toxic: np.ndarray
    examples: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table | pa.RecordBatch, doc_ids: np.ndarray, toxic: np.ndarray
    ) -> "_Block":
        lengths = pc.list_value_length(rows["terms"]).to_numpy()
        example_indices = np.repeat(
            np.searchsorted(doc_ids, rows["doc_id"].to_numpy()), lengths
        )
        return cls(
            toxic,
            example_indices,
            *(pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights")),
        )

    def _evidence(self, rates: np.ndarray | float) -> np.ndarray:
        """Compute the evidence per example, given the rate of each entry."""
        return np.bincount(self.examples, self.weights * rates, len(self.toxic))

    def _explain(self, rates: np.ndarray, leak: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the evidence per example and each entry's responsibility for its example's label."""
        evidence = self._evidence(rates[self.terms])
        return (
            evidence,
            self.weights
            * rates[self.terms]
            * _compute_responsibility_scale(self.toxic, evidence, leak)[self.examples],
        )

    def exposure(self, n_terms: int) -> np.ndarray:
        """Return the total match weight per term."""
        return np.bincount(self.terms, self.weights, n_terms)

    def even_credit(self, n_terms: int) -> np.ndarray:
        """Return initial per-term responsibilities, splitting one unit per toxic example by match weight."""
        shares = self.weights / self._evidence(1.0)[self.examples]
        return np.bincount(self.terms, shares * self.toxic[self.examples], n_terms)

    def expectations(self, rates: np.ndarray, leak: float) -> np.ndarray:
        """Run the E-step and return per-example evidence concatenated with per-term responsibilities."""
        evidence, responsibilities = self._explain(rates, leak)
        return np.append(
            evidence, np.bincount(self.terms, responsibilities, len(rates))
        )

    def evidence_from_others(
        self,
        before: tuple[np.ndarray, float],
        rates: np.ndarray,
        exposure: np.ndarray,
        kept: np.ndarray,
    ) -> np.ndarray:
        """Compute leave-one-out evidence over the ``kept`` terms. ``before`` is the previous step's (rates, leak)."""
        loo_counts = np.maximum(
            (rates * exposure)[self.terms] - self._explain(*before)[1], 0
        )
        return self._evidence(
            loo_counts / (exposure[self.terms] - self.weights) * kept[self.terms]
        )


@dataclass(frozen=True)
class _Exposures:
    """Sparse example-term matrix. Each entry is the total grammar weight of a term's matches in an example."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    n_words: np.ndarray
    entries: _Block | DataFrame

    @classmethod
    def of(cls, examples: DataFrame, terms: list[str]) -> "_Exposures":
        matcher = _ClauseMatcher(dict.fromkeys(terms, 1.0))
        rows = examples.mapInArrow(
            lambda batches: _extract_term_features(matcher, batches),
            from_arrow_schema(_TABULATED),
        )
        rows = stage(corpus.join_on_doc_id(rows, examples.drop("text")))
        metadata = (
            rows.select("doc_id", "toxic", "n_words", F.size("terms").alias("size"))
            .toArrow()
            .sort_by("doc_id")
        )
        doc_ids, toxic, n_words, sizes = (
            column.to_numpy() for column in metadata.columns
        )
        if sizes.sum() > LOCAL_ENTRIES:
            return cls(doc_ids, toxic, n_words, rows)
        return cls(
            doc_ids,
            toxic,
            n_words,
            _Block.of(rows.toArrow().sort_by("doc_id"), doc_ids, toxic),
        )

    def total(
        self, size: int, block_fn: Callable[..., np.ndarray], *args
    ) -> np.ndarray:
        """Sum ``block_fn(block, *args)`` over all blocks. Each call must return an array of length ``size``."""
        if isinstance(self.entries, _Block):
            return block_fn(self.entries, *args)
        broadcast = self.entries.sparkSession.sparkContext.broadcast(
            (self.doc_ids, self.toxic, args)
        )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_ids, toxic, block_args = broadcast.value
            sums = sum(
                (
                    block_fn(_Block.of(batch, doc_ids, toxic), *block_args)
                    for batch in batches
                ),
                np.zeros(size),
            )
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"place": indices, "amount": sums[indices]})

        totals = (
            self.entries.mapInArrow(sum_partition, "place long, amount double")
            .groupBy("place")
            .sum("amount")
            .toArrow()
        )
        broadcast.destroy()
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _fit_noisy_or(
    data: _Exposures, priors: dict[str, float]
) -> tuple[dict[str, float], tuple[float, ...]]:
    """Fit rates for P(toxic) = 1 - exp(-leak - evidence) by expectation maximisation, then fit the logistic curve."""
    prior = np.array(list(priors.values()))
    n_terms = len(priors)
    n_examples = len(data.toxic)
    exposure = data.total(n_terms, _Block.exposure, n_terms) + _PRIOR_MATCHES
    # EM barely updates rates once an example is saturated, so terms from long documents must be initialised low.
    rates, leak = (
        data.total(n_terms, _Block.even_credit, n_terms) + _PRIOR_MATCHES * prior
    ) / exposure, 0.01
    for _ in range(_EM_STEPS):
        previous = rates, leak
        evidence, counts = np.split(
            data.total(n_examples + n_terms, _Block.expectations, *previous),
            [n_examples],
        )
        rates = (counts + _PRIOR_MATCHES * prior) / exposure
        leak = max(
            leak * _compute_responsibility_scale(data.toxic, evidence, leak).mean(),
            1e-4,
        )
    keep_mask = (rates >= _LEAST_RATE) | (prior > 0)

    # Use leave-one-out evidence, or the logistic regression would be overconfident in the fitted rates.
    evidence = data.total(
        n_examples, _Block.evidence_from_others, previous, rates, exposure, keep_mask
    )
    features = [
        np.ones(len(evidence)),
        np.log(evidence + _LEAST_EVIDENCE),
        np.log1p(data.n_words / _USUAL_WORDS),
    ]
    curve = _fit_logistic_regression(
        np.column_stack(features), data.toxic, np.array(_PLAIN_CURVE)
    )
    return {
        term: float(rate) for term, rate, keep in zip(priors, rates, keep_mask) if keep
    }, tuple(curve.tolist())


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate MAP coefficients under a unit-variance normal prior, using Newton's method with a capped step size."""
    coefficients = prior.copy()
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - targets) + coefficients - prior
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(prior)), gradient
        )
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return coefficients
