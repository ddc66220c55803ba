"""Tests for the predefined queries against the sample tables."""

import zlib

import duckdb
import pytest

from offerlake.llm import queries
from tests.support import sort_rows, rows, get_sample_dir

TABLES = ("documents", "benchmark", "labels", "conversations", "embeddings")


def query_chat_digests(spark, data_dir):
    return queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))


def run_duckdb_query(data_dir, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def assert_columns_match(df, expected):
    """Assert that the DataFrame matches the non-empty Arrow table on that table's columns."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    expected_rows = [
        tuple(map(approx_if_float, row))
        for row in sort_rows(zip(*expected.to_pydict().values()))
    ]
    assert expected_rows and rows(df, *expected.column_names) == expected_rows


def test_quality_scores_predict_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = dict(
        zip(
            *run_duckdb_query(data_dir, "SELECT doc_id, quality FROM labels")
            .to_pydict()
            .values()
        )
    )
    scored = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for quality in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert (
            sum(row.predicted == quality for row in held_out) >= 0.9 * len(held_out) > 0
        )


def test_line_dedup_removes_only_reported_duplicates_and_keeps_first_occurrence(spark):
    data_dir = get_sample_dir("sf0.01")
    seen = set()
    total_removed = 0
    texts = dict(
        zip(
            *run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
    results = rows(queries.line_dedup(spark, data_dir))
    assert [doc_id for doc_id, *_ in results] == sorted(texts)
    for doc_id, text, n_removed, runs in results:
        removed = {
            n
            for run in runs.split(",")
            if run
            for n in range(*map(int, run.split(":")))
        }
        lines = texts[doc_id].split("\n")
        assert text == "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        for line_no, line in enumerate(map(str.strip, lines)):
            assert line_no not in removed or line in seen or not line
            seen.add(line)
        assert n_removed == len(removed)
        total_removed += n_removed
    assert total_removed > 100
