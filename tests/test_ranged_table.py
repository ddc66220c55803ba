import random
from unittest import mock

import pytest

from offerlake.plans.compaction import compact
from offerlake.sources.ranged_table import RangePartitionedTable
from offerlake.sources.stored_table import DailyTable
from offerlake.sources.usage import get_period_sizes
from tests.support import sort_rows, rows

SCHEMA = "id long, note string"


@pytest.mark.parametrize("size", [5_000, 50_000])
def test_single_id_merge_rewrites_one_partition_at_any_table_size(
    spark, build, tmp_path, size
):
    # Skewed keys: the ids get increasingly sparse, and one hot key holds a third of the rows.
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "id", part_rows=1_000)
    table.append(spark.range(size).selectExpr("if(id % 3 = 0, 100, id * id) AS id"))
    for target_id in (121, (size - 1) ** 2):
        folders_before = set(table.folders())
        update_df = build.frame(SCHEMA, [(target_id, "new")])
        assert len(table.folders_for(update_df)) == 1
        table.merge(update_df, update_df.select("id"))
        assert (
            0
            < table.read_folders(sorted(folders_before - set(table.folders()))).count()
            < 1_500
        )
    assert table.read().count() == size


def test_merges_match_list_model_and_compaction_combines_small_partitions(
    spark, build, tmp_path
):
    rng = random.Random(1)
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "id", part_rows=40)
    ids, expected = [None, -(2**63), 2**63 - 1, *range(-40, 40)], []
    for batch, count in enumerate([300, 0, 3, 3, 3]):
        new_rows = [(key, str(batch)) for key in rng.choices(ids, k=count)]
        deleted_ids = [ids[batch], rng.choice(ids)]
        table.merge(
            build.frame(SCHEMA, new_rows),
            build.frame("id long", [(key,) for key in deleted_ids]),
        )
        expected = [
            row for row in expected if row[0] is None or row[0] not in deleted_ids
        ] + new_rows
        assert rows(table.read()) == sort_rows(expected)

    for key in (100, 200, 300):
        table.append(build.frame(SCHEMA, [(key, "late")]))
    rows_before = rows(table.read())
    num_partitions = get_period_sizes(table).count()
    compact(table)
    assert (
        rows(table.read()) == rows_before
        and get_period_sizes(table).count() <= num_partitions - 2
    )


@pytest.mark.parametrize("is_scattered", [False, True])
@pytest.mark.parametrize("by_day", [False, True])
def test_append_shuffles_only_unclustered_input(spark, tmp_path, by_day, is_scattered):
    table_args = spark, str(tmp_path), "id long, day date"
    table = (
        DailyTable(*table_args, "day")
        if by_day
        else RangePartitionedTable(*table_args, "id", part_rows=50)
    )
    ids_df = spark.range(600, numPartitions=4)
    input_df = ids_df.selectExpr("id * 151 % 600 AS id") if is_scattered else ids_df
    input_df = input_df.selectExpr("id", "DATE'2026-01-01' + int(id div 50) AS day")
    with mock.patch.object(table, "_write", wraps=table._write) as write_spy:
        table.append(input_df)
    (written_df,) = write_spy.call_args.args
    assert (
        "Exchange" in written_df._jdf.queryExecution().executedPlan().toString()
    ) == is_scattered
    assert rows(table.read()) == rows(input_df)
    assert len(table.read().inputFiles()) == len(table.folders()) == 12
