"""Pre- and post-processing for similarity search over documents as sets of word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields one shingle. Shingles are identified by a 64-bit hash, and sets by a 128-bit `digest`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    explode,
    monotonically_increasing_id,
    nvl,
    when,
)

from offerlake.llm.documents import document_key, pack_rows, unpack_rows, text_or_empty
from offerlake.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    offsets,
    iter_text_chunks,
)
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize

# Maps a batch of sorted shingle sets to one array of unsigned 64-bit values per set.
SummaryFunction = Callable[[list[np.ndarray]], list[np.ndarray]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `document` key and `text`."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def shingle_set(width: int, summary_fn: SummaryFunction = list) -> Column:
    """Return a struct of `n_shingles`, `digest` and `summary` (default: all shingles) for `text`."""

    def iter_shingle_sets(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
        hashes = tokens.shingles(width)
        for start, count in zip(
            offsets(tokens.counts).tolist(), tokens.counts.tolist()
        ):
            shingles = np.sort(
                hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def summarise_chunk(chunk: list[bytes]) -> pa.StructArray:
        sets = list(
            iter_shingle_sets(TokenizedTexts(chunk, NON_WHITESPACE, lower=True))
        )
        summaries = summary_fn(sets)
        values = np.concatenate(summaries).view(np.int64)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "summary": pa.ListArray.from_arrays(
                offsets(np.array([*map(len, summaries)])), values
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    @arrow_udf("struct<n_shingles:long, digest:binary, summary:array<long>>")
    def summarise_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarise_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return summarise_texts("text")


def build_shingle_rows(
    texts: DataFrame, width: int, summary_fn: SummaryFunction
) -> DataFrame:
    """Materialize the `document`, `shingle_set` and a `set_id` per row of `select_keyed_texts`."""
    rows = texts.select("document", shingle_set(width, summary_fn).alias("set"))
    set_id = monotonically_increasing_id().alias("set_id")
    return materialize(rows.select("document", "set.*", set_id))


def deduplicate_sets(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate non-empty sets, keeping the minimum `document` and `set_id` and counting `copies`."""
    min_aggs = (
        F.min(name).alias(name)
        for name in ("set_id", "document", "n_shingles", *columns)
    )
    return (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(*min_aggs, F.count("*").alias("copies"))
    )


def with_unshared_count(
    sets: DataFrame,
    values_df: DataFrame,
    values_col: str,
    pair_key: Column | None = None,
) -> DataFrame:
    """Add `n_unshared`: the count of a set's `values_col` elements unique to one `values_df` row.

    A value also counts as unshared if it occurs in exactly two rows whose `pair_key` values are
    bitwise complements.
    """
    by_value = values_df.withColumn("value", explode(values_col)).groupBy("value")
    owner_ids = when(F.count("*") == 1, array(F.min("set_id")))
    if pair_key is not None:
        is_complement_pair = (F.count("*") == 2) & (bit_xor(pair_key) == -1)
        owner_ids = owner_ids.when(
            is_complement_pair, array(F.min("set_id"), F.max("set_id"))
        )
    unshared = by_value.agg(owner_ids.alias("lone")).select(
        explode("lone").alias("set_id")
    )
    counts = unshared.groupBy("set_id").agg(F.count("*").alias("n_unshared"))
    return sets.join(counts.hint("merge"), "set_id", "left").fillna(0, "n_unshared")


def with_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute the full `shingles` for rows of `deduplicate_sets` and materialize the result."""
    sets_with_text = texts.join(sets.hint("merge"), "document").dropDuplicates(
        ["document"]
    )
    shingles = shingle_set(width)["summary"]
    return materialize(
        sets_with_text.withColumn("shingles", shingles).drop("document", "text")
    )


def with_representative(
    rows: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each row's `component` id and representative document `first` (null if unlinked)."""
    clustered = materialize(
        sets.join(components.hint("merge"), "set_id", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest", "document", "copies", "nvl(component, set_id) AS component"
        )
    )
    representatives = clustered.groupBy("component").agg(
        F.min("document").alias("first"), F.count("*").alias("sets")
    )
    labels = look_up(clustered, representatives, ["component"], "sets", col("digest"))
    labels = labels.select("digest", "copies", "component", "first")
    labelled = look_up(
        rows.drop("summary"), labels, ["digest"], "copies", col("set_id")
    )
    return labelled.withColumn("component", nvl("component", "set_id"))


def filter_by_document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` for each `document` key in `keys`."""
    rows = pack_rows(docs, document=document_key()).join(
        keys.hint("merge"), "document", "semi"
    )
    return unpack_rows(rows.dropDuplicates(["document"]))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once a step is materialized, not at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
