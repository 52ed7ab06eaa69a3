"""Fixed-size text fingerprints using one-permutation MinHash, implemented entirely in Spark SQL expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all
texts (optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and the similarity estimate
corrects for random collisions (b-bit MinHash; Li and König, 2010).

Each fingerprint depends only on its own row, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest

from starsift.errors import InputError
from starsift.llm import corpus

_PROBES = 8


def _bind_sql_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that Spark does not recompute it on every lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"


@dataclass(frozen=True)
class Fingerprinter:
    """Builds MinHash fingerprints of ``bins`` values, ``bits`` bits each, from lowercased word shingles."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise InputError(
                "Bins and bits must be powers of two, with up to 32 bits a bin and at least 64 in all."
            )

    def fingerprint(self, text_col: str) -> Column:
        """Return the fingerprint of a text column as an array of bit-packed 64-bit integers.

        A text shorter than the shingle size is treated as a single shingle, so null, empty and blank texts share one
        fingerprint that is dissimilar to all others.
        """
        words = f"array_remove(split(lower(coalesce({text_col}, '')), '[ \\\\t-\\\\r]'), '')"
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        shingle = ", ".join(
            f"get(words, start + {offset})" for offset in range(self.shingle_words)
        )
        hashes = _bind_sql_variable(
            "words",
            words,
            f"sort_array(transform({starts}, start -> xxhash64({shingle})))",
        )

        is_first_in_bin = f"place = 0 OR {self._bin_of('hash')} != {self._bin_of('hashes[place - 1]')}"
        minima = _bind_sql_variable(
            "hashes", hashes, f"filter(hashes, (hash, place) -> {is_first_in_bin})"
        )
        filled_bins = f"transform(minima, hash -> {self._bin_of('hash')})"

        # Rehash with the bin index so the low bits of a copied value are independent of those in its source bin.
        values = f"transform(sequence(0, {self.bins - 1}), bin -> xxhash64(element_at(minima, {self._source()}), bin))"
        return expr(
            _bind_sql_variable(
                "values",
                _bind_sql_variable(
                    "minima", minima, _bind_sql_variable("filled", filled_bins, values)
                ),
                self._packed(),
            )
        )

    def _bin_of(self, hash_sql: str) -> str:
        return f"int(shiftrightunsigned({hash_sql}, {65 - self.bins.bit_length()}))"

    def _source(self) -> str:
        """Build SQL for the position in ``filled`` of the source for ``bin``: itself, or its first non-empty probe.

        Unbounded probing visits the bins in uniformly random order. If the first few probes miss, the fallback therefore
        samples that order directly by picking the non-empty bin with the smallest random key.
        """
        probes = [
            "bin",
            *[
                f"int(pmod(xxhash64(bin, {-attempt}), {self.bins}))"
                for attempt in range(1, _PROBES + 1)
            ],
        ]
        random_keys = "transform(filled, (other, place) -> shiftleft(xxhash64(bin, other), 32) + place + 1)"
        source = f"array_min({random_keys}) & 2147483647"
        for probe in reversed(probes):
            source = _bind_sql_variable(
                "found",
                f"array_position(filled, {probe})",
                f"if(found > 0, found, {source})",
            )
        return f"int({source})"

    def _packed(self) -> str:
        bins_per_word = 64 // self.bits
        low_bits = " | ".join(
            f"shiftleft(values[word * {bins_per_word} + {slot}] & {(1 << self.bits) - 1}L, {slot * self.bits})"
            for slot in range(bins_per_word)
        )
        return f"transform(sequence(0, {self.bins // bins_per_word - 1}), word -> {low_bits})"

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprint columns, clamped to [0, 1]."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(left ^ right, {shift})" for shift in range(self.bits)
        )
        mismatch_counts = f"zip_with({left_col}, {right_col}, (left, right) -> bit_count(({any_bit_differs}) & {low_bit_mask}L))"
        match_rate = (
            1
            - expr(
                f"aggregate({mismatch_counts}, 0, (total, differing) -> total + differing)"
            )
            / self.bins
        )
        collision_prob = 0.5**self.bits
        return greatest(
            (match_rate - collision_prob) / (1 - collision_prob), match_rate * 0
        )


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as a lowercase hex string."""
    return expr(
        f"lower(array_join(transform({fingerprint_col}, word -> lpad(hex(word), 16, '0')), ''))"
    )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return each ``doc_id`` with the ``fingerprint`` of its text.

    Identical texts get identical fingerprints, and null text is treated as empty.

    Texts are never truncated. Documents with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    return corpus.texts(docs).select(
        "doc_id", fingerprinter.fingerprint("text").alias("fingerprint")
    )
