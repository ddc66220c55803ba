"""Five-stage pipeline that builds a training mix from raw documents.

Run with `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`. DATA_DIR must contain the Parquet tables
`documents`, `labels` and `benchmark`. With `--work-dir`, each stage's output is persisted there,
and an interrupted run resumes after its last completed stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from offerlake.llm.decontamination import decontaminate
from offerlake.llm.documents import unpack_rows
from offerlake.llm.jaccard import JaccardJoin
from offerlake.llm.line_dedup import LineDedup, get_original_texts
from offerlake.llm.quality_classifier import QualityClassifier
from offerlake.llm.queries import TRAINING_MIX, read_table, read_training_labels
from offerlake.llm.resuming import run_stages
from offerlake.llm.words import NON_WHITESPACE
from offerlake.session import build_session
from offerlake.sources.scratch import materialize, materialize_job_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop the documents that it rejects.

    Null and empty texts are scored normally, long texts are not truncated, and duplicate rows get
    the same score. If there are no labels, all documents are kept. Columns pass through unchanged.
    """
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).keep_good(
        docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences in `text`, keeping the first, and drop documents left blank.

    `n_chars` is recomputed and all other columns pass through. Texts that were already null or
    empty are kept, and rows with the same id and text are left for the next stage to deduplicate.
    Long texts are not truncated.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    rows = LineDedup().apply(docs.select("doc_id", "text", packed_row))
    rows = rows.where((col("n_removed_lines") == 0) | col("text").rlike(NON_WHITESPACE))
    cleaned = unpack_rows(rows, text=col("text"), n_chars=length("text").cast("long"))
    return cleaned if "n_chars" in docs.columns else cleaned.drop("n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Line deduplication has already removed the lines that near duplicates share, which hides their
    similarity. Modified documents are therefore also compared using their original text.

    Texts without words never match and are kept, and long texts are not truncated. Rows with the
    same id and text are deduplicated. Columns pass through unchanged.
    """
    original_texts = materialize(
        get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(
        docs, former_texts=original_texts
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire item.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or
    dropped together. Columns pass through unchanged.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, numbering each repetition in `copy`.

    A null source is treated as a separate source, a null text has zero words, and long texts are
    counted in full. Duplicate rows each count and are sampled equally often. Columns added by the
    mix overwrite input columns of the same name.
    """
    return TRAINING_MIX.apply(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet.

    Outputs go to the session's shared checkpoint directory. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix and, if `--work-dir` is set, print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    parser.add_argument(
        "--work-dir", help="keep the stages here, and pass over finished ones"
    )
    args = parser.parse_args()
    spark = build_session()
    # Fail fast on a missing table, rather than hours later in the stage that reads it.
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, args.data_dir, name)
    if args.work_dir:
        tables = run_stages(spark, STAGES, args.data_dir, args.work_dir)
        for name, table in tables.items():
            print(f"{name}: {table.count():,} rows")
        mix = tables["source_mix"]
    else:
        mix = run(spark, args.data_dir)
    mix.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
