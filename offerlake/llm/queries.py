"""Queries for each operator, taking `(spark, data_dir)` and returning a flat DataFrame.

`data_dir` contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `labels`
(doc_id, quality) and `embeddings` (vec_id, embedding), each stored as NAME.parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from offerlake.functions.lists import literal_list
from offerlake.llm.chat import ChatTemplate, format_chats
from offerlake.llm.clustering import KMeansClustering
from offerlake.llm.credentials import find_secrets
from offerlake.llm.decontamination import find_benchmark_passages
from offerlake.llm.divergence import DivergenceAudit
from offerlake.llm.jaccard import JaccardJoin
from offerlake.llm.licenses import COMMON_NOTICES, with_license_notices
from offerlake.llm.line_dedup import LineDedup
from offerlake.llm.minhash import MinHashDedup
from offerlake.llm.mixing import SourceMix, cyclic_weights
from offerlake.llm.personal_data import with_personal_data
from offerlake.llm.quality_classifier import QualityClassifier
from offerlake.llm.quality_rules import QualityRules

TRAINING_MIX = SourceMix(cyclic_weights(3, 1, 2), budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. One third is held out for testing."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def expected_sql(name: str) -> str:
    """Load the DuckDB reference SQL that computes a query's expected result."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )

    def summarize_items(item_ids: Column) -> list[Column]:
        ids_csv = array_join(sort_array(item_ids.cast("array<string>")), ",")
        return [
            _array_size(item_ids).alias("n_items"),
            sha2(ids_csv, 256).alias("items_sha256"),
        ]

    return find_benchmark_passages(
        docs, benchmark, about_items=summarize_items
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words=3, threshold=0.9).components(docs)


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format, parse back and hash conversations to audit a chat template and its loss mask.

    Each digest covers a whole conversation, so conversations are not split here.
    """
    text = col("text")
    parsed = format_chats(turns, template).select(
        "conv_id",
        "n_messages",
        length(text).cast("long").alias("formatted_chars"),
        template.read_turns(text).alias("turns"),
        array_join(template.read_loss(text, col("loss_spans")), "").alias("loss"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        _array_size(col("turns")).alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    docs = read_table(spark, data_dir, "documents")
    secrets = col("secrets")
    return find_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *_span_summary(secrets, ["assign", "access", "hex"]),
        array_join(secrets["verdict"], ",").alias("verdicts"),
        _array_size(_filter_by_field(secrets, "verdict", ["live"])).alias("n_live"),
        _array_size(_filter_by_field(secrets, "verdict", ["example"])).alias(
            "n_example"
        ),
        array_max(secrets["n_owners"]).alias("most_owners"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    last_copies = TRAINING_MIX.apply(docs, keep_unused=True).where(
        "nvl(copy, 0) = copies"
    )
    return last_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * nvl(copy, 0) AS taken",
        "copies",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = QualityRules().judge(docs, labels)
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. Base notices are exact matches of the four common names."""
    notices = col("notices")
    base_notices = _filter_by_field(
        _filter_by_field(notices, "edits", [0]),
        "phrase",
        [n.phrase for n in COMMON_NOTICES],
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return with_license_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
        _format_spans(notices, "label", "start", "end").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines from each document that already occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_runs = _format_spans(col("removed_runs"), "start", "end").alias(
        "removed_runs"
    )
    return (
        LineDedup()
        .apply(docs)
        .select("doc_id", "text", "n_removed_lines", removed_runs)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, data_dir))
    return classifier.with_scores(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _array_size(col("attention")).alias("n_passages"),
        array_max("attention").alias("top_attention"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    spans = col("personal_data")
    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary(spans, ["email", "ip", "card", "phone"]),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, 10 iterations) and return each embedding's cluster and centroid digest."""
    kmeans = KMeansClustering(clusters=8, dimensions=64, rounds=10, seed=3)
    result = kmeans.fit(read_table(spark, data_dir, "embeddings"))
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    digest = literal_list(digests, "string")[col("cluster")]
    return result.assignments.withColumn("centroid_sha256", digest)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and top 200 distinctive terms."""
    return DivergenceAudit().report(read_table(spark, data_dir, "documents"))


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.85 on five-word shingles) and flag representatives."""
    dedup = MinHashDedup(shingle_words=5, threshold=0.85, bands=32, band_bins=6)
    return dedup.components(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Check whether a row is in the holdout split. False for null IDs, which have no label."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _array_size(items: Column) -> Column:
    return size(items).cast("long")


def _filter_by_field(items: Column, field: str, values: Sequence) -> Column:
    return F.filter(items, lambda item: item[field].isin(*values))


def _format_spans(spans: Column, *fields: str) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each base kind, a digest of those spans, and a list of all spans."""
    base_spans = _format_spans(
        _filter_by_field(spans, "kind", base_kinds), "kind", "start", "end"
    )
    return [
        *(
            _array_size(_filter_by_field(spans, "kind", [kind])).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(base_spans, 256).alias("base_sha256"),
        _format_spans(spans, "kind", "start", "end").alias("spans"),
    ]
