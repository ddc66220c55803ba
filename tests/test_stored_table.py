import pytest

from offerlake.days import DateRanges
from offerlake.plans.compaction import CompactionPolicy, compact
from offerlake.sources.stored_table import PERIOD, StoredTable, SummaryTable
from offerlake.sources.usage import (
    get_period_sizes,
    size_text,
    get_storage_sizes,
    get_unused_sizes,
)
from tests.builders import day
from tests.support import SimulatedCrash, crash_at_commit, rows

SCHEMA = "n int, d date"
INITIAL_ROWS = [(1, day(0)), (2, day(1)), (3, day(31)), (4, None)]


@pytest.fixture(params=["month", "day"])
def table(request, spark, build, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA, "d", request.param)
    table.append(build.frame(SCHEMA, INITIAL_ROWS))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    empty_df = StoredTable(spark, str(tmp_path), SCHEMA, "d").read(
        DateRanges.of([day(0)])
    )
    assert empty_df.columns == ["n", "d"] and empty_df.isEmpty()


def test_read_by_date_prunes_partitions(table):
    february_df = table.read(DateRanges.between(day(31)))
    assert rows(february_df) == [(3, day(31))]
    assert all("2026-02" in path for path in february_df.inputFiles())


def test_replace_days_overwrites_only_requested_dates(table, build):
    february_folders = table.folders(DateRanges.of([day(31)]))
    snapshot_df = table.read()
    table.replace_days(
        build.frame(SCHEMA, [(5, day(2)), (6, day(31))]),
        DateRanges.of([day(1), day(2)]),
    )
    assert rows(table.read(), "n") == [(1,), (3,), (4,), (5,)]
    assert table.folders(DateRanges.of([day(31)])) == february_folders
    assert rows(snapshot_df) == INITIAL_ROWS


def test_replace_days_with_new_date_rewrites_no_partitions(table, build):
    table.replace_days(build.frame(SCHEMA, [(5, day(2))]), DateRanges.of([day(2)]))
    assert table.unused_folders() == []


def test_merge_upserts_and_deletes_rows_by_key(table, build):
    table.merge(
        build.frame(SCHEMA, [(1, day(40))]),
        build.frame("n int", [(1,), (4,)]),
        batch_id=3,
    )
    assert rows(table.read()) == [(1, day(40)), (2, day(1)), (3, day(31))]
    table.merge(build.frame(SCHEMA, [(7, None)]), build.frame("d date", [(day(31),)]))
    assert rows(table.read()) == [(1, day(40)), (2, day(1)), (7, None)]
    assert table.has_batch(3) and not table.has_batch(4)


def test_external_folders_are_visible_only_after_adopt(table, build):
    build.frame(SCHEMA, [(5, day(2))]).write.parquet(
        f"{table.path}/imported/{PERIOD}=2026-01"
    )
    assert rows(table.read()) == INITIAL_ROWS
    table.adopt("imported")
    assert rows(table.read(DateRanges.of([day(2)]))) == [(5, day(2))]


def test_crash_before_commit_leaves_table_unchanged(table, build):
    with pytest.raises(SimulatedCrash), crash_at_commit("table"):
        table.overwrite(build.frame(SCHEMA, [(9, day(0))]))
    assert rows(table.read()) == INITIAL_ROWS
    assert len(table.unused_folders()) == 1


def test_rewrite_rejects_concurrently_replaced_folders(table, build):
    stale_folders = table.folders()
    table.overwrite(build.frame(SCHEMA, []))
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(stale_folders, files=1)
    assert table.read().isEmpty()


def test_storage_sizes_count_only_active_files(table, spark, tmp_path):
    sizes = [path.stat().st_size for path in tmp_path.rglob("*.parquet")]
    with pytest.raises(SimulatedCrash), crash_at_commit("table"):
        table.append(table.read())
    empty = StoredTable(spark, str(tmp_path / "empty"), SCHEMA)
    sizes_df = get_storage_sizes(
        {("A", "full"): table, ("A", "empty"): empty, ("B", "again"): table}
    )
    table_stats = 4, len(sizes), sum(sizes)
    assert rows(sizes_df.drop("size_text")) == [
        ("A", "Total", *table_stats),
        ("A", "empty", 0, 0, 0),
        ("A", "full", *table_stats),
        ("B", "Total", *table_stats),
        ("B", "again", *table_stats),
        ("Total", "Total", *(2 * value for value in table_stats)),
    ]
    unused = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) - sum(
        sizes
    )
    unused_df = get_unused_sizes({("A", "full"): table, ("A", "empty"): empty})
    assert dict(rows(unused_df, "table_name", "unused_bytes")) == {
        "Total": unused,
        "full": unused,
    }


def test_summaries_are_appended_and_merged_on_read_or_compaction(
    spark, build, tmp_path
):
    def sum_by_date(counts):
        return counts.groupBy("d").sum("n").toDF("d", "n")

    table = SummaryTable(spark, str(tmp_path), SCHEMA, sum_by_date)
    for total, num_active, num_replaced in ((3, 1, 0), (6, 2, 0), (9, 1, 3)):
        table.upsert(build.frame(SCHEMA, [(1, day(0)), (2, day(0))]))
        if num_replaced:
            compact(table)
        assert rows(table.read()) == [(total, day(0))]
        assert (len(table.folders()), len(table.unused_folders())) == (
            num_active,
            num_replaced,
        )


def test_size_text_uses_base_1024_units(build):
    sizes = build.frame("n bigint", [(0,), (1023,), (1024,), (1536 * 1024,), (2**50,)])
    formatted = [text for _, text in rows(sizes.selectExpr("n", size_text("n")))]
    assert formatted == ["0 bytes", "1023 bytes", "1.0 kB", "1.5 MB", "1024.0 TB"]


@pytest.fixture
def fragmented(spark, build, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, "d")
    for offset in range(3):
        batch = [
            (1, day(offset)),
            (1, day(offset)),
            (2, day(31 + offset)),
            (3, day(31)),
            (None, None),
        ]
        table.append(build.frame(SCHEMA, batch).coalesce(1))
    return table


def test_compaction_merges_small_files_and_preserves_rows(fragmented):
    before = rows(fragmented.read())
    policy = CompactionPolicy(min_rows=4)
    assert [outcome.rewritten for outcome in compact(fragmented, policy)] == [
        True,
        True,
        False,
    ]
    assert rows(get_period_sizes(fragmented)) == [
        ("2026-01", 1, 6),
        ("2026-02", 1, 6),
        ("undated", 3, 3),
    ]
    assert rows(fragmented.read()) == before
    assert not any(outcome.rewritten for outcome in compact(fragmented, policy))


def test_compaction_isolates_failures_per_partition(fragmented, monkeypatch):
    before = rows(fragmented.read())
    original_commit = fragmented._commit

    def fail_january_commit(added, replaced):
        if replaced[0].endswith("2026-01"):
            raise SimulatedCrash("made up for the test")
        original_commit(added, replaced)

    monkeypatch.setattr(fragmented, "_commit", fail_january_commit)
    january, february, _ = compact(fragmented, CompactionPolicy(min_rows=4))
    assert january.error and not january.rewritten and february.rewritten
    assert rows(fragmented.read()) == before


@pytest.mark.parametrize(
    "files, count", [(2, 1000), (2, 999_999), (3, 1_000_001), (10**6, 10**11)]
)
def test_compaction_policy_reduces_file_count_and_is_idempotent(files, count):
    policy = CompactionPolicy()
    assert policy.needs_rewrite(files, count) and policy.files_for(count) < files
    assert not policy.needs_rewrite(policy.files_for(count), count)
