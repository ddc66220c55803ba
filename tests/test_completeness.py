from offerlake.operators.completeness import find_delivery_gaps, reconcile_layers
from tests.builders import Delivery, day, make_evening_timestamp, offer
from tests.support import rows


def test_reports_delivery_gap_types_and_outage_lengths(build):
    landing = build.landing(
        Delivery("pracuj", 2, []),
        Delivery("pracuj", 3, [{}, "null"]),
        Delivery("pracuj", 5, [{}], arrives=8),
        Delivery("pracuj", 6, [{}], arrives=9),
        Delivery("pracuj", 7, [{}]),
        Delivery("pracuj", 7, [], time="190000"),
    )
    audit = build.audit(
        {},
        {"file_date": day(1), "status": "ERROR"},
        {"file_date": day(2), "status": "IN_PROGRESS"},
        {
            "file_date": day(6),
            "loaded_at": make_evening_timestamp(6),
            "status": "PARTIAL",
        },
        {"file_date": day(20), "portal": "Pracuj"},
    )
    gaps = rows(find_delivery_gaps(landing, audit))
    assert [gap[1:] for gap in gaps if gap[0] == "pracuj"] == [
        (day(1), "FAILED", None, 4),
        (day(2), "EMPTY", None, 4),
        (day(3), "UNREADABLE", None, 4),
        (day(4), "ABSENT", None, 4),
        (day(5), "LATE", 3, None),
        (day(7), "EMPTY", None, 1),
    ]
    assert [gap[2:] for gap in gaps if gap[0] != "pracuj"] == [("ABSENT", None, 8)] * 24


def test_reconciliation_matches_duplicates_one_to_one_and_never_matches_nulls(build):
    bronze_keys = [(1, "a"), (1, "a"), (1, "a"), (2, ""), (3, "a")]
    raw = build.raw(
        "pracuj", *({"source_file_id": n, "offer_id": key} for n, key in bronze_keys)
    )
    silver_keys = [(1, "a"), (1, None), (2, ""), (9, "a")]
    offers = [
        offer(i, bronze_file_id=n, source_offer_id=key)
        for i, (n, key) in enumerate(silver_keys)
    ]
    result_df = reconcile_layers(
        build.audit(*[{}] * 4), raw, build.table("silver_offers", offers)
    )
    assert rows(result_df.drop("portal", "file_date", "records_inserted")) == [
        (1, "SUCCESS", 3, 2, 2, 1, "DIFFERENT"),
        (2, "SUCCESS", 1, 1, 0, 0, "MATCHED"),
        (3, "SUCCESS", 1, 0, 1, 0, "BRONZE_ONLY"),
        (4, "SUCCESS", 0, 0, 0, 0, "NO_ROWS"),
        (9, None, 0, 1, 0, 1, "SILVER_ONLY"),
    ]
