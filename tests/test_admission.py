import random

from offerlake.operators.admission import (
    filter_records_by_ids,
    judge_records,
    get_stored_ids,
)
from offerlake.operators.landing import (
    file_manifest,
    detect_schema_drift,
    select_latest_files,
)
from offerlake.session import clone_session
from tests.builders import Delivery, day, make_evening_timestamp
from tests.support import rows, count_shuffled_rows


def verdicts(build, *deliveries, history=()):
    landing = build.landing(*deliveries)
    stored_ids = get_stored_ids(build.raw("nofluff", *history))
    verdicts_df = judge_records(
        select_latest_files(landing.files), landing.records, stored_ids
    )
    return [verdict for _, verdict in rows(verdicts_df, "record_id", "verdict")]


def test_recurring_offer_is_readmitted_every_31_days(build):
    deliveries = (
        Delivery("nofluff", offset, [{"id": "a"}]) for offset in (0, 20, 30, 31, 61, 62)
    )
    expected = ["ADMITTED", "REPEAT", "REPEAT", "ADMITTED", "REPEAT", "ADMITTED"]
    assert verdicts(build, *deliveries) == expected


def test_does_not_deduplicate_within_file_or_across_portals(build):
    actual = verdicts(
        build,
        Delivery("protocol", 0, [{"id": "a"}, {"id": "a"}]),
        Delivery("pracuj", 1, [{"ID": "a"}]),
        history=[{"offer_id": "a"}],
    )
    assert actual == ["ADMITTED"] * 3


def test_undated_and_malformed_records_do_not_block_later_records(build):
    actual = verdicts(
        build,
        Delivery("joinit", 0, [{"id": "a"}]),
        # The second record is deliberately truncated JSON.
        Delivery(
            "joinit", 1, [{"id": "a", "date_posted": "2026-01-01"}, '{"id": "b", ']
        ),
        Delivery(
            "joinit",
            2,
            [{"id": "a", "date_posted": "N/A"}, {"id": "a", "date_posted": None}],
        ),
    )
    assert actual == ["UNDATED", "ERROR", "ERROR", "ADMITTED", "UNDATED"]


def test_ids_are_compared_as_strings_from_case_sensitive_key(build):
    actual = verdicts(
        build,
        Delivery("pracuj", 0, [{"ID": 7}, {"id": 8}]),
        Delivery("pracuj", 1, [{"ID": "7"}, {"ID": 8}, {"ID": None}]),
    )
    assert actual == ["ADMITTED", "ADMITTED", "REPEAT", "ADMITTED", "REPEAT"]


def test_backfill_verdicts_match_sequential_file_loads(build):
    rng = random.Random(1)
    history = [(rng.choice("abcdef"), rng.randrange(-40, 300)) for _ in range(8)]
    deliveries = [
        Delivery(
            "nofluff",
            offset,
            [{"id": offer_id} for offer_id in rng.choices("abcdefgh", k=4)],
            arrives=offset + rng.choice([0, 0, 1, 29, 30, 31, 45]),
        )
        for offset in rng.sample(range(300), 120)
    ]
    deliveries.sort(key=lambda delivery: (delivery.arrives, delivery.name))

    stored, expected = list(history), []
    for delivery in deliveries:
        blocked_ids = {
            offer_id for offer_id, offset in stored if abs(offset - delivery.on) <= 30
        }
        ids = [body["id"] for body in delivery.bodies]
        expected += [
            "REPEAT" if offer_id in blocked_ids else "ADMITTED" for offer_id in ids
        ]
        stored += [(offer_id, delivery.arrives) for offer_id in set(ids) - blocked_ids]

    raw = [
        {"offer_id": offer_id, "loaded_at": make_evening_timestamp(offset)}
        for offer_id, offset in history
    ]
    assert verdicts(build, *deliveries, history=raw) == expected


def test_id_filter_is_exact_with_saturated_prefilter(build):
    rng = random.Random(2)
    ids = [
        (file_id, n)
        for file_id in (0, 1)
        for n in (-(2**63), *range(-200, 200), 2**63 - 1)
    ]
    selected_ids = sorted(rng.sample(ids, len(ids) // 2))
    records_df, ids_df = (
        build.frame("file_id long, record_id long", keys)
        for keys in (ids, selected_ids)
    )
    for count in (len(selected_ids), 1):
        assert rows(filter_records_by_ids(records_df, ids_df, count)) == selected_ids


def test_skipped_payloads_are_pruned_before_shuffle_with_broadcast_disabled(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records_df = session.range(300_000).selectExpr(
        "id % 3 file_id", "id record_id", "uuid() body"
    )
    filtered_df = filter_records_by_ids(
        records_df, records_df.where("record_id % 31 = 0").drop("body"), 9_678
    )
    assert len(filtered_df.collect()) == 9_678
    assert 9_678 <= count_shuffled_rows(filtered_df, "body") < 12_500


def test_selects_latest_file_name_per_day_even_if_empty(build):
    landing = build.landing(
        Delivery("pracuj", 0, [{"ID": 1}], time="080000"),
        Delivery("pracuj", 0, [], time="090000", arrives=-1),
        Delivery("old_pracuj", 0, [{"ID": 1}]),
    )
    assert rows(file_manifest(landing)) == [
        ("old_pracuj_20260101_180000.json", "old", day(0), 1, False),
        ("pracuj_20260101_080000.json", "pracuj", day(0), 1, False),
        ("pracuj_20260101_090000.json", "pracuj", day(0), 0, True),
    ]


def test_schema_drift_counts_record_once_per_unescaped_key(build):
    bodies = [
        '{"a": 1, "\\u0061": 2, "A": {"n": 1, "n": 2}}',
        '{"a": "1", "b": null}',
        "{}",
        "[]",
    ]
    bodies.append('{"a": "[1]", "c": 1e999, "d": false, "e": []}')
    drift = detect_schema_drift(build.landing(Delivery("pracuj", 0, bodies)).records)
    assert rows(drift, "json_key", "value_type", "records", "share") == [
        ("A", "object", 1, 0.25),
        ("a", "number", 1, 0.25),
        ("a", "string", 2, 0.5),
        ("b", "null", 1, 0.25),
        ("c", "number", 1, 0.25),
        ("d", "boolean", 1, 0.25),
        ("e", "array", 1, 0.25),
    ]
