"""Mix sources to target weights using a proportionate-fair (Pfair) schedule.

Each source's documents are concatenated in a seeded random order and split into fixed-size blocks. ``pfair`` derives
each block's release time and deadline from its source's weight and assigns slots by earliest deadline first. After any
number of slots, every source deviates from its exact share by less than one block.

Documents are mapped to blocks with prefix sums and to slots with a join on the block, so a source that dominates the
corpus is still distributed over as many tasks as it needs.
"""

import math
import statistics
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr

from starsift.errors import InputError
from starsift.llm import corpus, pfair
from starsift.llm.ordering import with_exclusive_prefix_sum
from starsift.llm.staging import stage
from starsift.operators.joins import disable_broadcast
from starsift.sources.parquet import require_columns

BLOCK_CHARS = 8192

# Limit the number of sources because the weights are copied to every task.
MAX_SOURCES = 10_000

# Sources with more epochs than this have their epochs split across multiple tasks.
EPOCHS_PER_TASK = 64

Source = str | None


def to_integer_weights(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Return the smallest integers exactly proportional to the positive weights, based on their decimal strings."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise InputError("Target weights must be finite and not negative.")
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in sorted(weights.items(), key=repr)
        if weight > 0
    }
    total = sum(exact_weights.values())
    common_denominator = math.lcm(
        *[(weight / total).denominator for weight in exact_weights.values()]
    )
    return {
        source: int(weight / total * common_denominator)
        for source, weight in exact_weights.items()
    }


@dataclass(frozen=True)
class Streams:
    """Concatenated documents per source. A document's size is its character count plus one for a separator."""

    documents: DataFrame
    sizes: dict[Source, int]
    block_chars: int

    @classmethod
    def of(
        cls, docs_df: DataFrame, block_chars: int = BLOCK_CHARS, seed: int = 0
    ) -> "Streams":
        """Build one stream per ``source``. Null is a valid source, and null text is treated as empty.

        Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, extra columns are
        ignored regardless of name, and empty input produces no rows.
        """
        docs_df = corpus.deduplicate_by_doc_id(
            require_columns(docs_df, ["source"], "The documents table")
        )
        doc_sizes_df = stage(
            docs_df.selectExpr(
                "CAST(doc_id AS long) AS doc_id",
                "CAST(source AS string) AS source",
                "coalesce(length(text), 0) + 1L AS size",
                f"xxhash64(CAST(doc_id AS long), {int(seed)}L) AS lot",
            )
        )
        source_sizes = (
            doc_sizes_df.groupBy("source")
            .agg(F.sum("size"))
            .orderBy("source")
            .take(MAX_SOURCES + 1)
        )
        if len(source_sizes) > MAX_SOURCES:
            raise InputError(
                f"At most {MAX_SOURCES:,} sources can be mixed; map the small ones to a common name."
            )
        return cls(
            with_exclusive_prefix_sum(
                doc_sizes_df, "offset", "size", ["lot", "doc_id"], ("source",)
            ),
            dict(source_sizes),
            block_chars,
        )

    def blocks(self) -> dict[Source, int]:
        """Return the number of blocks in one epoch of each source, rounded up."""
        return {
            source: -(-size // self.block_chars) for source, size in self.sizes.items()
        }

    def tempered_weights(self, exponent: float = 0.5) -> dict[Source, float]:
        """Return temperature-scaled weights, ``size ** exponent``, which upweight small sources."""
        return {source: size**exponent for source, size in self.sizes.items()}

    def tempered_quotas(self, exponent: float = 0.5) -> dict[Source, int]:
        """Return block quotas: one epoch for sources up to the median size, temperature-scaled for larger ones."""
        block_counts = self.blocks()
        median = statistics.median(block_counts.values() or [1])
        return {
            source: min(count, math.ceil(median * (count / median) ** exponent))
            for source, count in block_counts.items()
        }


def _explode_epochs(docs_df: DataFrame, max_epochs: int) -> DataFrame:
    """Return one row per document and ``epoch`` in which it starts within the ``needed`` length of its stream."""
    last_epoch_expr = "(needed - 1 - offset) DIV stream"
    if max_epochs <= EPOCHS_PER_TASK:
        return docs_df.withColumn(
            "epoch", expr(f"explode(sequence(0, {last_epoch_expr}))")
        )
    epoch_chunks_df = docs_df.withColumn(
        "first", expr(f"explode(sequence(0, {last_epoch_expr}, {EPOCHS_PER_TASK}))")
    )
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    epochs_expr = f"explode(sequence(first, least(first + {EPOCHS_PER_TASK - 1}, {last_epoch_expr})))"
    return epoch_chunks_df.repartition(num_partitions, "doc_id", "first").withColumn(
        "epoch", expr(epochs_expr)
    )


def mix_sources(
    streams: Streams, weights: Mapping[Source, float], num_slots: int
) -> DataFrame:
    """Schedule ``num_slots`` blocks from the streams in proportion to ``weights``. Return one row per document span.

    A span is the part of ``doc_id`` that falls in one ``block`` of its ``source``: ``length`` characters from ``start``.
    The block's ``slot`` lies between its ``release`` and ``deadline``, and ``position`` is the span's offset in the
    mixed text. An exhausted source restarts in a new ``epoch``. Documents beyond a source's share and sources without
    a weight are omitted. Weights for sources with no documents are ignored, and the rest are normalized to sum to 1
    and returned in the ``weight`` column.
    """
    spark = streams.documents.sparkSession
    block_chars = streams.block_chars
    shares = to_integer_weights(
        {
            source: weight
            for source, weight in weights.items()
            if source in streams.sizes
        }
    )
    source_weights = pfair.SourceWeights(shares.values())
    # A source's last released block may not be scheduled, in which case the inner join drops it.
    required_chars = {
        source: num_blocks * block_chars
        for source, num_blocks in zip(shares, source_weights.released_before(num_slots))
    }
    targets = [
        (
            source_index,
            source,
            share / source_weights.total,
            streams.sizes[source],
            required_chars[source],
        )
        for source_index, (source, share) in enumerate(shares.items())
    ]
    targets = spark.createDataFrame(
        targets, "owner long, name string, weight double, stream long, needed long"
    )
    selected_df = streams.documents.join(
        broadcast(targets), expr("source <=> name")
    ).filter("offset < needed")
    spans_df = (
        _explode_epochs(
            selected_df,
            max(
                (
                    -(-required_chars[source] // streams.sizes[source])
                    for source in shares
                ),
                default=0,
            ),
        )
        .withColumn("opens", expr("epoch * stream + offset"))
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(opens DIV {block_chars}, (opens + size - 1) DIV {block_chars})"
                )
            ),
        )
        .withColumn("begins", expr(f"greatest(opens, block * {block_chars})"))
    )
    return spans_df.join(
        disable_broadcast(pfair.build_schedule(spark, source_weights, num_slots)),
        ["owner", "block"],
    ).selectExpr(
        "doc_id",
        "source",
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        f"slot * {block_chars} + begins % {block_chars} AS position",
        "begins - opens AS start",
        f"least(opens + size, (block + 1) * {block_chars}) - begins AS length",
    )
