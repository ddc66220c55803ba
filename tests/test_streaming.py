"""Test that streaming jobs produce the same tables regardless of batching, crashes and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from offerlake import schemas
from offerlake.queries.expected import load_expected_sql
from offerlake.sources.dataset import Dataset
from offerlake.streaming.benefits import maintain_benefit_demand
from offerlake.streaming.refresh import refresh_from_folder, refresh_from_stream
from offerlake.streaming.sightings import (
    maintain_current_offers,
    maintain_listing_spells,
)
from offerlake.streaming.steps import maintain_step_ledger
from tests.awkward import write_edge_case_tables
from tests.builders import (
    Delivery,
    make_arrow_table,
    day,
    make_evening_timestamp,
    make_nofluff_record,
    add_sequential_ids,
)
from tests.support import assert_matches_sql, crash_at_commit, rows

STREAMS = {
    "stream_step_ledger": ("run_events", maintain_step_ledger),
    "stream_listing_spells": ("landing_records", maintain_listing_spells),
    "stream_current_offers": ("landing_records", maintain_current_offers),
    "stream_benefit_demand": ("silver_offers", maintain_benefit_demand),
}


def add_file(dataset, name, table):
    folder = Path(dataset.path) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    parquet.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("query", STREAMS)
def test_out_of_order_stream_with_restarts_matches_batch_result(spark, tmp_path, query):
    source, stream_job = STREAMS[query]
    data_dir = write_edge_case_tables(tmp_path)
    dataset = Dataset(spark, str(tmp_path / "inbox"))
    extra_args = (
        [Dataset(spark, data_dir).dimensions()] if source == "silver_offers" else []
    )
    source_table = parquet.read_table(f"{data_dir}/{source}.parquet")
    shuffled_indices = random.Random(7).sample(
        range(len(source_table)), len(source_table)
    )

    def run_stream():
        return stream_job(dataset.stream(source), *extra_args, str(tmp_path / "kept"))

    add_file(dataset, source, source_table.take(shuffled_indices[0::3]))
    table = run_stream()
    for batch, after_commit in ((1, False), (2, True)):
        add_file(dataset, source, source_table.take(shuffled_indices[batch::3]))
        with pytest.raises(StreamingQueryException), crash_at_commit(
            table.path, after=after_commit
        ):
            run_stream()
    assert assert_matches_sql(
        run_stream().read().drop("file_name"), load_expected_sql(query), data_dir
    )


def test_late_file_updates_only_affected_partitions(
    spark, tmp_path, warehouse, dimensions
):
    dataset = Dataset(spark, str(tmp_path / "inbox"))
    monthly_offers = warehouse.facts["month_offers"]

    def write_deliveries(first_record_id, *deliveries):
        records = add_sequential_ids(
            "record_id", (r for d in deliveries for r in d.records), first_record_id
        )
        listing = [delivery.listing for delivery in deliveries]
        add_file(
            dataset, "landing_files", make_arrow_table(schemas.LANDING_FILES, listing)
        )
        add_file(
            dataset,
            "landing_records",
            make_arrow_table(schemas.LANDING_RECORDS, records),
        )

    def run_stream():
        refresh_from_stream(warehouse, dataset, dimensions)
        return rows(monthly_offers.read(), "month", "total_offers")

    write_deliveries(
        0,
        *(
            Delivery("nofluff", offset, [make_nofluff_record(str(offset))])
            for offset in (0, 31, 59)
        ),
    )
    assert run_stream() == [(1, 1), (2, 1), (3, 1)]

    write_deliveries(
        10,
        Delivery(
            "joinit",
            0,
            [{"id": "x", "date_posted": "N/A", "job_mode": "?"}],
            arrives=60,
        ),
        Delivery(
            "nofluff", 60, [make_nofluff_record("59"), make_nofluff_record("new")]
        ),
    )
    with pytest.raises(StreamingQueryException), crash_at_commit(
        "silver/offers", after=True
    ):
        run_stream()
    assert run_stream() == [(2, 1), (3, 2)]
    assert warehouse.offers.read().count() == 5
    assert not any(
        folder.endswith("2026-02") for folder in monthly_offers.unused_folders()
    )


def test_json_files_are_ingested_once_regardless_of_mtime(
    tmp_path, warehouse, dimensions
):
    root = tmp_path / "deliveries"

    def run_stream():
        refresh_from_folder(warehouse, str(root), dimensions)
        return rows(warehouse.facts["month_offers"].read(), "month", "total_offers")

    Delivery("nofluff", 31, [make_nofluff_record("a")]).write_under(root)
    assert run_stream() == [(2, 1)]
    os.utime(
        Delivery("nofluff", 0, [make_nofluff_record("b")]).write_under(root), (1e9, 1e9)
    )
    assert run_stream() == [(1, 1), (2, 1)]
    event_count = warehouse.run_events().count()
    assert (
        run_stream() == [(1, 1), (2, 1)]
        and warehouse.run_events().count() == event_count
    )
    assert warehouse.offers.unused_folders() == []
    run_statuses = rows(
        warehouse.daily_runs.read(), "run_date", "missing_sources", "status"
    )
    assert run_statuses == [(day(offset), 3, "PARTIAL_SUCCESS") for offset in (0, 31)]


def test_backlog_micro_batches_process_complete_files_in_order(
    spark, tmp_path, warehouse, dimensions
):
    dataset = Dataset(spark, str(tmp_path / "inbox"), batch_bytes=1)
    deliveries = [
        Delivery("nofluff", 30, [make_nofluff_record("a")]),
        Delivery("nofluff", 31, [make_nofluff_record(key) for key in "bca"]),
    ]
    listing = [delivery.listing for delivery in deliveries]
    records = add_sequential_ids(
        "record_id", (record for d in deliveries for record in d.records)
    )
    add_file(dataset, "landing_files", make_arrow_table(schemas.LANDING_FILES, listing))
    for chunk in (records[2:], records[:2]):
        add_file(
            dataset, "landing_records", make_arrow_table(schemas.LANDING_RECORDS, chunk)
        )
    refresh_from_stream(warehouse, dataset, dimensions)

    assert rows(warehouse.facts["month_offers"].read(), "month", "total_offers") == [
        (1, 1),
        (2, 2),
    ]
    assert warehouse.run_events().select("run_id").distinct().count() == 2


def test_single_event_rewrites_small_fraction_of_ledger(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "inbox"))
    event = {
        "step_name": "load",
        "event_type": "START",
        "event_time": make_evening_timestamp(0),
    }
    start_events = [{**event, "event_id": n, "run_id": n} for n in range(5_000)]
    for events in (
        start_events,
        [{**event, "event_id": 5_000, "run_id": 4_000, "event_type": "ERROR"}],
    ):
        add_file(dataset, "run_events", make_arrow_table(schemas.RUN_EVENTS, events))
        ledger = maintain_step_ledger(
            dataset.stream("run_events"), str(tmp_path / "kept"), 200
        )
    assert rows(ledger.read().where("status != 'PENDING'"), "run_id") == [(4_000,)]
    assert ledger.read_folders(ledger.unused_folders()).count() < len(start_events) / 7
