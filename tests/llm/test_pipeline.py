import random

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, length

import corpus_pipeline
from offerlake.llm.quality_classifier import QualityClassifier
from offerlake.llm.queries import read_training_labels
from offerlake.sources.scratch import materialize
from tests.builders import make_arrow_table
from tests.llm.corpora import EDGE_CASE_ROWS, junk, prose, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(data_dir, texts, labels, benchmark_items):
    docs = [
        {
            "doc_id": n,
            "text": text,
            "source": ["a", "b", None][n % 3],
            "n_chars": len(text),
        }
        for n, text in texts
    ]
    for name, ddl, records in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", "doc_id long, quality int", labels),
        ("benchmark", "item_id long, text string", benchmark_items),
    ):
        parquet.write_table(
            make_arrow_table(ddl, records), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted():
    """Build a synthetic corpus: IDs 0 to 199 are clean, and each later one targets one stage."""
    rng = random.Random(1)
    texts = {n: f"{prose(rng, 120)}\n{prose(rng, 60)}" for n in range(200)}
    texts |= {n: junk(rng, 150) for n in range(200, 260)}
    benchmark_text = prose(rng, 30)
    unique_line = prose(rng, 150)
    texts[300] = texts[1]
    texts[301] = f"{unique_line}\n{texts[2].splitlines()[1]}"
    texts[302] = texts[3].replace("\n", " changed ")
    texts[303] = f"{prose(rng, 100)} {benchmark_text}"
    # Multi-line near-duplicates that line deduplication reduces to their one changed line.
    for original_id, n_lines in ((4, 12), (5, 40), (6, 4_000)):
        lines = [prose(rng, 25) for _ in range(n_lines)]
        texts[original_id] = "\n".join(lines)
        lines[n_lines // 2] += " changed"
        texts[300 + original_id] = "\n".join(lines)
    texts[307] = f"{prose(rng, 100_000)} {benchmark_text}"
    return texts, benchmark_text, unique_line


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, planted):
    texts, benchmark_text, unique_line = planted
    labels = [{"doc_id": n, "quality": int(n < 200)} for n in range(260)]
    data_dir = write_tables(
        tmp_path, texts.items(), labels, [{"item_id": 1, "text": benchmark_text}]
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    edge_cases_df = spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string")
    columns, remaining_ids = docs.columns, set(texts)

    removed_by_stage = [set(range(200, 260)), {300}, {302, 304, 305, 306}, {303, 307}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        input_df = docs.unionByName(edge_cases_df, allowMissingColumns=True)
        result_df = materialize(stage(spark, input_df, data_dir))
        docs, remaining_ids = (
            result_df.where("doc_id < 9000"),
            remaining_ids - removed_ids,
        )
        assert result_df.columns == columns
        assert rows(docs, "doc_id", "row") == [
            (doc_id, "theirs") for doc_id in sorted(remaining_ids)
        ]
        if name == "quality_classifier":
            classifier = QualityClassifier.fit(
                input_df, read_training_labels(spark, data_dir)
            )
            n_edge_cases_kept = (
                classifier.with_scores(edge_cases_df).where("score >= 0.5").count()
            )
        else:
            n_edge_cases_kept = len(EDGE_CASE_ROWS) - (name == "jaccard_join")
        assert result_df.count() - len(remaining_ids) == n_edge_cases_kept

    expected_texts = {**texts, 301: unique_line}
    assert all(expected_texts[n] == text for n, text in rows(docs, "doc_id", "text"))
    assert docs.where(col("n_chars") != length("text")).isEmpty()
    mix_input_df = docs.unionByName(edge_cases_df, allowMissingColumns=True)
    mixed_rows = corpus_pipeline.mix_sources(
        spark, mix_input_df.where("NOT doc_id <=> 6"), data_dir
    ).collect()
    n_words = sum(len(expected_texts[n].split()) for n in remaining_ids - {6})
    assert sum(row.size for row in mixed_rows) == pytest.approx(1.5 * n_words, rel=0.1)
    assert {row.copy for row in mixed_rows} == {1, 2}
    assert sum(row.text == "the same row twice over" for row in mixed_rows) % 2 == 0
    long_doc_df = corpus_pipeline.mix_sources(spark, docs.where("doc_id = 6"), data_dir)
    assert set(rows(long_doc_df, "size")) == {(100_000,)}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()
