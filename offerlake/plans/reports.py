"""Build and store the data quality warning report for the latest day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, to_date

from offerlake.days import ALL_DATES, DateRanges
from offerlake.frames import union_all
from offerlake.operators import findings
from offerlake.operators.admission import get_stored_ids
from offerlake.operators.audit import SUPERSEDED
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.ordering import with_row_number
from offerlake.operators.silver import Silver
from offerlake.portals import RawTables
from offerlake.sources.scratch import materialize
from offerlake.sources.warehouse import Warehouse

# Limit findings per warning so that extracts stay small enough for manual review.
MAX_EXTRACT_ROWS = 10_000


def get_latest_warnings(
    raw: RawTables, silver: Silver, dimensions: Dimensions
) -> dict[str, DataFrame]:
    """Return the ten warning DataFrames by name, for the latest load date and latest Silver date."""
    latest_load_date = lit(get_stored_ids(raw).agg(F.max("stored_on")).first()[0])
    raw = {
        name: df.where(to_date("loaded_at") == latest_load_date)
        for name, df in raw.items()
    }
    silver = silver.latest_day()
    unknown_labels = findings.unknown_labels(silver.offers, dimensions)
    return {
        "bronze_raw_offers_check": findings.missing_fields(raw),
        "bronze_double_offers": findings.duplicate_offers(raw),
        "silver_benefits": findings.unmatched_benefits(silver, dimensions),
        "silver_tech": findings.unmatched_technologies(silver, dimensions),
        "silver_salaries": findings.incomplete_salaries(silver, dimensions),
        "silver_specs": findings.unmatched_specs(silver.offers, dimensions),
        "silver_contracts": unknown_labels.where("label_kind = 'contract'"),
        "silver_levels": unknown_labels.where("label_kind = 'level'"),
        "silver_modes": unknown_labels.where("label_kind = 'mode'"),
        "silver_schedules": findings.find_unlabelled_schedules(silver),
    }


def report_warnings(
    warehouse: Warehouse,
    warning_dfs: dict[str, DataFrame],
    max_rows: int = MAX_EXTRACT_ROWS,
) -> DataFrame:
    """Overwrite the stored report with an extract of each warning, and return counts per warning.

    Each finding is stored as a JSON string. Warnings exceeding `max_rows` are truncated to their
    most frequent names if they have a `cnt` column, and otherwise to the findings that sort first.
    """
    all_findings = _to_findings(warning_dfs)
    counts = all_findings.groupBy("warning_name").agg(count("*").alias("total_rows"))
    name_col = col("warning_name")
    oversized_warnings = [
        row.warning_name for row in counts.collect() if row.total_rows > max_rows
    ]
    truncated_extracts = (
        all_findings.where(name_col == warning)
        .orderBy(desc("cnt"), "finding")
        .limit(max_rows)
        for warning in oversized_warnings
    )
    full_extracts = all_findings.where(~name_col.isin(oversized_warnings))
    warehouse.warning_extracts.overwrite(
        union_all([full_extracts, *truncated_extracts])
    )
    return counts.withColumn("extracted_rows", least("total_rows", lit(max_rows)))


def get_all_findings(
    warning_dfs: dict[str, DataFrame], max_rows: int = MAX_EXTRACT_ROWS
) -> DataFrame:
    """Return every finding with its warning's `total_rows` count and an `in_extract` flag."""
    ranked = with_row_number(
        _to_findings(warning_dfs), ["warning_name"], [desc("cnt"), "finding"]
    )
    in_extract = f"position <= {max_rows} AS in_extract"
    return ranked.selectExpr(
        "warning_name", "finding", in_extract, "group_size AS total_rows"
    )


def get_warehouse_warnings(
    warehouse: Warehouse, days: DateRanges = ALL_DATES
) -> dict[str, DataFrame]:
    """Run `get_latest_warnings` on the warehouse's tables, reading only the latest of `days`."""
    nonempty_loads = warehouse.audit.read(days).where(
        f"records_inserted > 0 AND status != '{SUPERSEDED}'"
    )
    latest_dates = nonempty_loads.selectExpr(
        "date(max(loaded_at))", "max(file_date)"
    ).first()
    load_day, offer_day = (DateRanges.of([day] if day else []) for day in latest_dates)
    return get_latest_warnings(
        warehouse.raw(load_days=load_day),
        warehouse.silver(offer_day),
        warehouse.dimensions(),
    )


def _to_findings(warning_dfs: dict[str, DataFrame]) -> DataFrame:
    return materialize(
        union_all(
            df.selectExpr(
                f"'{name}' AS warning_name",
                "to_json(struct(*), map('ignoreNullFields', 'false')) AS finding",
                "cnt" if "cnt" in df.columns else "0L AS cnt",
            )
            for name, df in warning_dfs.items()
        )
    )
