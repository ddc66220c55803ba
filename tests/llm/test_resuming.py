import pytest
from pyspark.sql.functions import upper

from offerlake.llm.resuming import run_stages
from offerlake.sources.scratch import materialize
from tests.llm.corpora import documents
from tests.support import SimulatedCrash, rows


@pytest.fixture
def folders(build, tmp_path):
    docs = documents(build, [(n, f"text {n}") for n in range(6)], clashing=False)
    docs.write.parquet(f"{tmp_path}/data/documents.parquet")
    return f"{tmp_path}/data", f"{tmp_path}/work"


def even(spark, docs, data_dir):
    return materialize(docs).where("doc_id % 2 = 0")


def shouted(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing_midway(spark, docs, data_dir):
    return docs.where("IF(doc_id = 4, raise_error('stopped on purpose'), true)")


def not_again(spark, docs, data_dir):
    raise SimulatedCrash


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(spark, [("first", even), ("second", failing_midway)], *folders)

    for second_stage in (shouted, not_again):
        tables = run_stages(
            spark, [("first", not_again), ("second", second_stage)], *folders
        )
        assert rows(tables["first"]) == [(n, f"text {n}") for n in (0, 2, 4)]
        assert rows(tables["second"]) == [(n, f"TEXT {n}") for n in (0, 2, 4)]


def test_rejects_checkpoints_with_different_lineage(spark, folders, tmp_path):
    data_dir, work_dir = folders
    first_df = run_stages(spark, [("first", even)], data_dir, work_dir)["first"]
    first_df.write.parquet(f"{tmp_path}/other/documents.parquet")

    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [("first", even)], f"{tmp_path}/other", work_dir)
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [("earlier", shouted), ("first", even)], data_dir, work_dir)


def test_empty_stage_output_preserves_columns(spark, folders):
    stages = [
        ("none", lambda spark, docs, data_dir: docs.limit(0)),
        ("second", shouted),
    ]
    result_df = run_stages(spark, stages, *folders)["second"]
    assert result_df.columns == ["doc_id", "text"] and result_df.isEmpty()
