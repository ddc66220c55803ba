"""Mix sources to target weights by upsampling and downsampling, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from offerlake.llm.documents import document_key, pack_rows, unpack_rows, text_or_empty
from offerlake.llm.words import NON_WHITESPACE
from offerlake.operators.ordering import with_row_number
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default_weight` for unlisted and null sources."""
    weight_map = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [asc_nulls_last("source")])
        index = ((col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


@dataclass(frozen=True)
class SourceMix:
    """Allocates `budget` times the corpus word count across sources by weight.

    Each source is capped at `max_repeats` times its size, and any excess is redistributed to the
    other sources. Words are split on ASCII whitespace.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with the number of `copies` of each row to include in the mix.

        `copies` is the integer part of the source's sampling `rate` (`target / source_size`), plus
        one with probability equal to the fractional part. Sampling hashes the seed, ID and text, so
        reruns and duplicate rows get the same result. These columns and `size` overwrite existing
        columns of the same name. Null texts have size 0, and texts are never truncated. Null
        sources form their own group, a source with no words has rate 0, and empty input produces
        empty output.
        """
        rows = pack_rows(
            docs,
            key=struct(col("source").cast("string").alias("source")),
            size=regexp_count(text_or_empty(), lit(NON_WHITESPACE)).cast("long"),
            draw=shiftrightunsigned(xxhash64(lit(self.seed), document_key()), 11)
            / 2**53,
        )
        sources = rows.groupBy("key.source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        sources = materialize(self.weights(materialize(sources)))
        target = least(self._cap(), col("weight") * self._words_per_weight(sources))
        targets = sources.select(
            struct("source").alias("key"),
            "source_size",
            "documents",
            target.alias("target"),
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        return unpack_rows(
            look_up(rows, targets, ["key"], "documents", col("draw")),
            size=col("size"),
            source_size=col("source_size"),
            target=col("target"),
            rate=rate,
            copies=floor(rate) + (col("draw") < rate % 1).cast("long"),
        )

    def apply(self, docs: DataFrame, keep_unused: bool = False) -> DataFrame:
        """Explode each row of `plan` into `copies` rows, with a 1-based `copy` index.

        With `keep_unused`, each unsampled document is retained as one row with a null `copy`.
        """
        copy_indices = when(col("copies") > 0, sequence(lit(1), "copies"))
        explode_fn = explode_outer if keep_unused else explode
        return self.plan(docs).withColumn("copy", explode_fn(copy_indices))

    def _cap(self) -> Column:
        return col("source_size") * float(self.max_repeats)

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Compute words per unit of weight, iterating until no more sources reach their cap."""
        words_per_weight, n_capped = 0.0, None
        while True:
            is_capped = self._cap() <= col("weight") * words_per_weight
            totals = sources.agg(
                count_if(is_capped).alias("n_full"),
                F.sum("source_size").alias("words"),
                F.sum(when(is_capped, col("source_size")).otherwise(0)).alias(
                    "full_words"
                ),
                F.sum(when(~is_capped, col("weight").cast("decimal(38,15)"))).alias(
                    "weight"
                ),
            ).first()
            if totals.n_full == n_capped or not totals.weight:
                return words_per_weight
            remaining = (
                self.budget * totals.words - self.max_repeats * totals.full_words
            )
            words_per_weight = max(words_per_weight, remaining / float(totals.weight))
            n_capped = totals.n_full
