"""Tests for physical plan properties that matter at scale."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyarrow import parquet

from offerlake.days import DateRanges
from offerlake.operators import checks, facts, findings, normalise
from offerlake.operators.admission import get_dedup_history
from offerlake.operators.audit import get_accepted_loads
from offerlake.operators.runs import get_run_outcomes
from offerlake.plans.silver import read_bronze_rows
from offerlake.queries import gold, landing, market, quality, runs, silver, streams
from offerlake.sources.dataset import TABLE_SCHEMAS, Dataset
from offerlake.sources.warehouse import Warehouse
from tests.builders import make_arrow_table, day, make_evening_timestamp
from tests.support import rows, get_sample_dir, count_shuffled_rows


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, get_sample_dir("sf0.001"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalisation_does_not_shuffle(data):
    accepted = normalise.get_accepted_rows(
        data.raw(), get_accepted_loads(data.table("audit_file_log"))
    )
    assert "Exchange hashpartitioning" not in plan(
        normalise.build_nested_offers(accepted, make_evening_timestamp(0))
    )


def test_attribute_extraction_prunes_columns_and_parses_once(spark, data):
    plan_text = plan(silver.salaries_joinit(spark, data.path))
    assert "ReadSchema: struct<raw_id:bigint,salary:array<string>>" in plan_text
    assert plan_text.count("per hour") == 1


def test_daily_demand_pushes_down_date_filter_and_has_no_joins(data):
    daily_silver = data.silver().on(DateRanges.of([day(0)]))
    plan_text = plan(facts.day_offers(daily_silver, data.dimensions()))
    assert "GreaterThanOrEqual(offer_date,2026-01-01)" in plan_text
    assert "Join" not in plan_text
    assert not re.search("Filter .*lambdafunction", plan_text)


def test_daily_silver_pushes_down_file_id_filter_to_bronze_scan(spark, data, build):
    warehouse = Warehouse.temporary(spark, data.raw())
    warehouse.audit.append(build.audit({"file_id": 500}))
    raw = read_bronze_rows(warehouse, warehouse.audit.read())
    assert list(raw) == ["pracuj"] and "EqualTo(source_file_id,500)" in plan(
        raw["pracuj"]
    )


def test_dedup_pushes_down_lookback_window_to_history_scan(data):
    plan_text = plan(get_dedup_history(data.raw("pracuj"), DateRanges.of([day(30)])))
    assert "GreaterThanOrEqual(loaded_at,2026-01-01" in plan_text


def test_daily_unmatched_technologies_do_not_scan_history(spark, data):
    latest_silver = data.silver("technologies").latest_day()
    unmatched_df = findings.unmatched_technologies(latest_silver, data.dimensions())
    input_files = [
        path for path in unmatched_df.inputFiles() if "dim_members" not in path
    ]
    assert rows(
        spark.read.parquet(*input_files).select("offer_date").distinct()
    ) == rows(latest_silver.offers.select("offer_date").distinct())


def test_quality_checks_shuffle_headers_only_if_failures_exceed_broadcast_threshold(
    spark, data
):
    def run_checks(broadcast_threshold):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        flat_silver = Dataset(session, data.path).silver("technologies", "salaries")
        failures_df = checks.failure_rows(flat_silver)
        return rows(failures_df), count_shuffled_rows(failures_df, "url")

    (broadcast_rows, broadcast_shuffled), (fallback_rows, fallback_shuffled) = (
        run_checks("8k"),
        run_checks("-1"),
    )
    assert broadcast_rows == fallback_rows != []
    assert (
        broadcast_shuffled == 0
        and fallback_shuffled <= data.table("silver_offers").count()
    )


def test_run_duration_and_steps_are_aggregated_in_one_pass(data):
    plan_text = plan(get_run_outcomes(data.table("run_events")))
    assert plan_text.count("FileScan") == 2 and "Join" not in plan_text


def test_top_employers_applies_window_group_limit_before_shuffle(spark, data):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(market.top_employers(spark, data.path))
    )


@pytest.mark.parametrize(
    "query",
    [
        landing.repeat_window_backfill,
        quality.pattern_coverage,
        quality.rejected_offers_loc,
        runs.failure_report,
        market.rolling_mode_share,
        market.technology_pairs,
    ],
)
def test_all_joins_are_equi_joins_with_broadcast_disabled(spark, data, query):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Broadcast|Cartesian|EvalPython", plan(query(session, data.path))
    )


def test_queries_with_eager_actions_handle_empty_tables(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    queries = [
        gold.daily_refresh,
        gold.late_file_restatement,
        quality.warning_report,
        streams.incremental_refresh_stream,
        streams.stream_benefit_demand,
        market.technology_pairs,
        market.technology_bundles,
        market.stack_segments,
        market.vacancy_clusters,
        market.demand_forecast,
        market.salary_estimate,
        market.specialization_inference,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert all(
            pool.map(lambda query: query(spark, str(tmp_path)).isEmpty(), queries)
        )
