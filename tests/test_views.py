import pytest

from offerlake.frames import map_concurrently
from offerlake.operators import findings, normalise
from offerlake.operators.audit import get_accepted_loads
from offerlake.operators.runs import build_step_ledger
from offerlake.plans.load import load_files
from offerlake.plans.silver import build_silver
from offerlake.plans.views import publish_views
from offerlake.queries.expected import load_expected_sql
from offerlake.queries.quality import live_warehouse_views
from offerlake.sources import live_sql
from offerlake.sources.dataset import Dataset
from offerlake.sources.stored_table import StoredTable
from offerlake.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import MEMBERS, Delivery, day, make_nofluff_record
from tests.support import (
    SimulatedCrash,
    crash_at_commit,
    connect_duckdb,
    sort_rows,
    rows,
    get_sample_dir,
)


def test_views_on_empty_warehouse_reflect_writes_from_another_session(
    spark, build, tmp_path
):
    def read_view(name, *columns):
        return rows(spark.table(f"shown_{name}"), *columns)

    root = tmp_path / "a warehouse"
    publish_views(Warehouse(spark, str(root)), "shown_")
    assert (
        read_view("rejected_offers")
        == read_view("stg_nofluff")
        == read_view("run_steps")
        == []
    )

    writer = Warehouse(spark.newSession(), str(root))
    writer.members.append(build.table("dim_members", MEMBERS))
    unmatched_record = make_nofluff_record(
        "a", job_level="Director", benefits=["Owoce", "Sport"]
    )
    load_files(
        writer,
        build.landing(
            Delivery("nofluff", 0, [unmatched_record, make_nofluff_record("a")])
        ),
    )
    for _ in range(2):
        build_silver(writer)

    assert read_view("duplicate_offers") == [("nofluff", day(0), "a", 2)]
    assert read_view("unmatched_benefits") == [(day(0), "Owoce", 1, 1)]
    assert rows(spark.sql("SELECT missing_level FROM shown_rejected_offers")) == [
        (True,)
    ]
    assert (
        read_view("stg_nofluff", "offer_date", "specialization_list")
        == [(day(0), ["Backend"])] * 2
    )
    assert read_view("run_steps") == rows(build_step_ledger(writer.run_events()))

    sizes = dict.fromkeys(["Bronze", "Silver", "Gold", "Operations"], 0)
    for (layer, name), table in writer.tables.items():
        for folder in table.folders():
            files = (root / layer.lower() / name / folder).glob("*.parquet")
            sizes[layer] += sum(file.stat().st_size for file in files)
    del sizes["Operations"]
    totals = dict(read_view("v_total_obj_sizes", "layer", "size_bytes"))
    assert totals == sizes | {"Total": sum(sizes.values())}
    assert ("offers", sizes["Silver"]) in read_view(
        "v_silver_obj_sizes", "table_name", "size_bytes"
    )


def test_view_reads_latest_version_and_skips_unused_folders(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "id long")
    for i in range(12):
        table.overwrite(spark.range(i, i + 1, numPartitions=1))
        if i == 7:
            live_sql.initialise_table(table)
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW followed AS {live_sql.rows_sql(table)}"
            )
    with pytest.raises(SimulatedCrash), crash_at_commit("table"):
        table.append(spark.range(99))
    # Add a corrupt file to each unused folder so the query fails if it scans one.
    for folder in table.unused_folders():
        (tmp_path / "table" / folder / "spoilt.parquet").write_text("no Parquet")
    assert rows(spark.table("followed")) == [(11,)]


def test_views_match_operator_output(spark, tmp_path):
    dataset = Dataset(spark, write_edge_case_tables(tmp_path))
    raw = dataset.raw()
    dimensions = dataset.dimensions()
    audit = dataset.table("audit_file_log")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), raw)
    warehouse.members.append(dimensions.members)
    warehouse.audit.append(audit)
    build_silver(warehouse)
    warehouse.offers.append(dataset.table("silver_offers"))

    silver = warehouse.silver()
    staged_df = normalise.staged_offers(
        normalise.get_accepted_rows(raw, get_accepted_loads(audit))
    )
    benefits = findings.unmatched_benefits(silver, dimensions)
    technologies = findings.unmatched_technologies(silver, dimensions)
    expected = {
        **{
            f"stg_{portal}": staged_df.where(staged_df.portal == portal)
            for portal in raw
        },
        "raw_offers_pracuj": raw["pracuj"],
        "missing_fields": findings.missing_fields(raw),
        "duplicate_offers": findings.duplicate_offers(raw),
        "unmapped_schedules": normalise.unmapped_schedules(raw),
        "unmatched_benefits": findings.with_day_rank(benefits, "benefit_name"),
        "unmatched_technologies": findings.with_day_rank(
            technologies, "technology_name"
        ),
        "unmatched_specs": findings.unmatched_specs(silver.offers, dimensions),
        "unknown_labels": findings.unknown_labels(silver.offers, dimensions),
        "incomplete_salaries": findings.incomplete_salaries(silver, dimensions),
        "rejected_offers": findings.rejected_offers(silver, dimensions),
        "rejected_offers_loc": findings.rejected_offers(
            silver, dimensions, by_city=True
        ),
    }
    publish_views(warehouse, "same_", expected)

    def is_empty_or_mismatched(name):
        expected_rows = rows(expected[name])
        return (
            not expected_rows
            or rows(spark.table(f"same_{name}"), *expected[name].columns)
            != expected_rows
        )

    results = zip(expected, map_concurrently(spark, is_empty_or_mismatched, expected))
    assert [name for name, failed in results if failed] == []


def test_staging_and_size_views_reflect_current_warehouse_state(spark):
    data_dir = get_sample_dir("sf0.001")
    staging_sql = f"""
        SELECT phase, 'stg_' || portal, count(*), count(DISTINCT company_name), max(offer_date)
        FROM ({load_expected_sql("stage_offers")})
        JOIN ({load_expected_sql("raw_rows")}) USING (portal, raw_id)
        JOIN (VALUES ('BEFORE'), ('AFTER')) t(phase) ON phase = 'AFTER' OR loaded_at < '2026-03-25'
        GROUP BY ALL"""
    expected = sort_rows(connect_duckdb(data_dir).sql(staging_sql).fetchall())
    actual = rows(live_warehouse_views(spark, data_dir))
    assert [row[:-1] for row in actual if row[-1] is None] == expected

    after, before = (
        [row[-1] for row in phase if row[-1]] for phase in (actual[:8], actual[8:])
    )
    for *layer_sizes, total in (before, after):
        assert len(layer_sizes) == 3 and sum(layer_sizes) == total
    assert after[-1] > before[-1]
