"""Term distribution divergence between corpus sources, and the terms that drive it.

A *group* is the set of documents with the same language and source. Its smoothed probability p of
a term is compared with another probability q using the chi-square summand f = (p - q) ** 2 / q, all
in integer arithmetic.

f depends only on a term's counts, and by Zipf's law most terms share the same few counts. Terms are
therefore grouped into *buckets* of equal counts, f is evaluated once per bucket, and buckets are
ranked by the number of terms that precede them. Only the top buckets are expanded back into terms.
A group's full vocabulary is never sorted or padded with the terms it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from offerlake.frames import union_all
from offerlake.llm.words import LETTERS, TokenizedTexts, iter_text_chunks
from offerlake.operators.skew import join_salted, look_up
from offerlake.sources.scratch import materialize, materialize_job_result

# Approximate number of sources each task pairs with all other sources in the same language.
_SOURCES_PER_SALT = 64
# Broadcast row limit. Group and bucket rows are small, with only a few numeric columns.
_BROADCAST_ROWS = 200_000
# Bytes of text per chunk when pre-aggregating term counts before the shuffle.
_COUNTED_BYTES = 8 << 20


@dataclass(frozen=True)
class DivergenceAudit:
    """Compares each source with the other sources in its language, and with the language overall.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary
    is the V terms that appear in at least `min_documents` of its documents. A term that occurs
    `count` times among N in-vocabulary tokens has the scaled probability
    1 + floor(`scale` * (count + `smoothing`) / (N + `smoothing` * V)).
    """

    min_documents: int = 3
    top_terms: int = 200
    smoothing: int = 1
    scale: int = 1_000_000_000

    def __post_init__(self) -> None:
        if self.smoothing < 1 or not 0 < self.scale <= 1_000_000_000:
            raise ValueError(
                "need a smoothing of 1 or more, and a scale from 1 to a billion"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return a report with columns `lang`, `source`, `part`, `item`, `value` and `rank`.

        In part "pair", the items are all other sources in the language, and the value is f summed
        over the vocabulary. In part "term", they are the top `top_terms` terms that occur in the
        group and are overrepresented relative to its language, and the value is f. Ranks start at 1
        per group and part, ordered by descending value and then by the item's UTF-8 bytes.

        A null `text`, `lang` or `source` is treated as empty. Groups with no terms are still
        compared, and all pairs in a language with an empty vocabulary have the value 0. Duplicate
        rows count as separate documents. Text is never truncated, other columns are ignored, and
        empty input gives empty output.
        """
        return materialize_job_result(docs.sparkSession, lambda: self._report(docs))

    def _report(self, docs: DataFrame) -> DataFrame:
        """Build the report, keying languages and groups by 64-bit hash and terms by their text."""
        coalesce_exprs = (
            f"nvl(string({name}), '') AS {name}" for name in ("lang", "source", "text")
        )
        docs = docs.selectExpr(*coalesce_exprs).withColumns(
            {"language": xxhash64("lang"), "group": xxhash64("lang", "source")}
        )
        terms = materialize(kept_terms(docs, self.min_documents))
        term_counts = terms.select("term", "lang_count", inline("uses"), "uses")
        buckets = term_counts.groupBy("group", "count", "lang_count").agg(
            F.count("*").alias("terms")
        )
        buckets = materialize(buckets)
        groups = materialize(self._groups(docs, terms, buckets))
        buckets = materialize(self._with_shares(buckets, groups))
        parts = {
            "pair": self._pairs(groups, buckets, term_counts),
            "term": self._top_terms(buckets, term_counts),
        }
        report = union_all(
            df.withColumn("part", lit(part)) for part, df in parts.items()
        )
        enriched = report.join(groups, "group")
        return enriched.select("lang", "source", "part", "item", "value", "rank")

    def _groups(
        self, docs: DataFrame, terms: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Compute `own_terms`, `kept_terms` (V) and the group and language denominators per group."""
        languages = terms.groupBy("language").agg(
            F.count("*").alias("kept_terms"), F.sum("lang_count").alias("lang_total")
        )
        totals = buckets.groupBy("group").agg(
            F.sum("terms").alias("own_terms"), expr("sum(terms * count) AS total")
        )
        groups = docs.drop("text").distinct().join(totals, "group", "left")
        pseudocounts = col("kept_terms") * self.smoothing
        return (
            groups.join(languages, "language", "left")
            .fillna(0)
            .withColumns(
                {name: col(name) + pseudocounts for name in ("total", "lang_total")}
            )
            .withColumn("p0", self._share("0L", "total"))
        )

    def _share(self, count: str, total: str) -> Column:
        """Compute the scaled probability, using decimals when count * scale could overflow 64 bits."""
        long_sql, decimal_sql = (
            f"1 + {numerator} * {self.scale} div greatest({total}, 1)"
            for numerator in (
                f"({count} + {self.smoothing})",
                f"({count} + {self.smoothing}BD)",
            )
        )
        return expr(
            f"if({count} < {2**62 // self.scale - self.smoothing}, {long_sql}, {decimal_sql})"
        )

    def _with_shares(self, df: DataFrame, groups: DataFrame) -> DataFrame:
        """Add the group's probability `p` for a term with that `count`, and `p0` for an unseen term."""
        totals = groups.select("group", "own_terms", "total", "lang_total", "p0")
        with_totals = look_up(
            df, totals, ["group"], "own_terms", struct("*"), _BROADCAST_ROWS
        )
        return with_totals.withColumn("p", self._share("count", "total"))

    def _top_terms(self, buckets: DataFrame, term_counts: DataFrame) -> DataFrame:
        bucket_keys = ["group", "count", "lang_count"]
        scored = buckets.withColumn("q", self._share("lang_count", "lang_total")).where(
            "p > q"
        )
        scored = scored.select(
            *bucket_keys, "terms", _chi_square_term("p", "q").alias("value")
        )
        by_value = Window.partitionBy("group").orderBy(desc("value"))
        top_scores = (
            _top_n_per_group(
                scored.groupBy("group", "value").sum("terms"), by_value, self.top_terms
            )
            .withColumn("ahead", F.sum("sum(terms)").over(by_value) - col("sum(terms)"))
            .where(col("ahead") < self.top_terms)
            .select("group", "value", "ahead")
        )
        top_buckets = scored.join(top_scores, ["group", "value"])
        expanded = look_up(
            term_counts.drop("uses"),
            top_buckets,
            bucket_keys,
            "terms",
            col("term"),
            _BROADCAST_ROWS,
        )
        by_term = Window.partitionBy("group", "value").orderBy("term")
        return (
            _top_n_per_group(
                expanded.where("value IS NOT NULL"), by_term, self.top_terms
            )
            .selectExpr("group", "term AS item", "value", "int(ahead + place) AS rank")
            .where(col("rank") <= self.top_terms)
        )

    def _pairs(
        self, groups: DataFrame, buckets: DataFrame, term_counts: DataFrame
    ) -> DataFrame:
        """Sum f per source pair, treating all terms as unseen and then correcting for observed ones.

        Each source's corrections are computed per bucket. Only terms that occur in both sources are
        processed individually, in the partitions that already store them.
        """
        left = groups.select("language", "group", "kept_terms", "p0")
        right = groups.selectExpr(
            "language", "group AS other", "source AS item", "p0 AS q0"
        )
        source_counts = groups.groupBy("language").count()
        pairs = join_salted(
            left, right, source_counts, col("group"), rows_per_salt=_SOURCES_PER_SALT
        )
        pairs = materialize(pairs.where("group != other"))

        left_probs = buckets.groupBy("group", "p").agg(F.sum("terms").alias("terms"))
        right_probs = left_probs.toDF("other", "q", "terms")
        pairs_by_term = self._with_shares(term_counts, groups).selectExpr(
            "(group, p, p0) AS own", "inline(uses)"
        )
        shared_terms = self._with_shares(
            pairs_by_term.where("group != own.group"), groups
        )
        shared_terms = shared_terms.selectExpr(
            "own.*", "group AS other", "p AS q", "p0 AS q0"
        )
        baseline = _chi_square_term("p0", "q0")
        left_only = _chi_square_term("p", "q0")
        right_only = _chi_square_term("p0", "q")
        summands = (
            (pairs, col("kept_terms") * baseline),
            (pairs.join(left_probs, "group"), col("terms") * (left_only - baseline)),
            (pairs.join(right_probs, "other"), col("terms") * (right_only - baseline)),
            (
                shared_terms,
                _chi_square_term("p", "q") - left_only - right_only + baseline,
            ),
        )
        by_value = Window.partitionBy("group").orderBy(desc("value"), "item")
        return (
            union_all(
                df.select("group", "other", f.alias("value")) for df, f in summands
            )
            .groupBy("group", "other")
            .agg(F.sum("value").alias("value"))
            .join(pairs, ["group", "other"])
            .select("group", "item", "value", row_number().over(by_value).alias("rank"))
        )


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each `term` that appears in at least `min_documents` documents of a `language`.

    `lang_count` is its total count in that language, and `uses` lists its `count` per `group`.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_chunks(batch["text"], _COUNTED_BYTES):
                yield _count_chunk(chunk, batch.slice(offset, len(chunk)))
                offset += len(chunk)

    doc_frequency = F.sum("documents").alias("documents")
    # Rows are already pre-aggregated, so repartition first to skip another map-side aggregation.
    return (
        docs.select("language", "group", "text")
        .mapInArrow(
            count_terms,
            "language long, group long, term binary, count long, documents long",
        )
        .withColumn("term", col("term").cast("string"))
        .repartition("group", "term")
        .groupBy("language", "group", "term")
        .agg(F.sum("count").alias("count"), doc_frequency)
        .repartition("term")
        .groupBy("term", "language")
        .agg(
            F.sum("count").alias("lang_count"),
            collect_list(struct("group", "count")).alias("uses"),
            doc_frequency,
        )
        .where(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_chunk(texts: list[bytes], docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group for one chunk of documents."""
    words = TokenizedTexts(texts, LETTERS, lower=True)
    terms = words.spellings().dictionary_encode()
    n_terms = max(len(terms.dictionary), 1)
    doc_term_keys, occurrences = np.unique_counts(
        words.owner * n_terms + terms.indices.to_numpy()
    )

    # Within the chunk, each group is identified by the index of its first document.
    _, first_indices, group_idx = np.unique(
        docs["group"], return_index=True, return_inverse=True
    )
    first_doc_idx = first_indices[group_idx][doc_term_keys // n_terms]
    group_term_keys, key_idx = np.unique_inverse(
        first_doc_idx * n_terms + doc_term_keys % n_terms
    )
    columns = {
        **{
            name: docs[name].take(group_term_keys // n_terms)
            for name in ("language", "group")
        },
        "term": terms.dictionary.take(group_term_keys % n_terms),
        "count": np.bincount(key_idx, occurrences).astype(np.int64),
        "documents": np.bincount(key_idx),
    }
    return pa.record_batch(columns)


def _chi_square_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _top_n_per_group(df: DataFrame, order: Window, limit: int) -> DataFrame:
    """Keep the top `limit` rows per window, numbered in `place`. Tasks prune before the shuffle."""
    return df.withColumn("place", row_number().over(order)).where(col("place") <= limit)
