"""Data quality checks for Silver. Parquet enforces no constraints, so they are validated here."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
)

from offerlake.frames import union_all
from offerlake.functions import labels
from offerlake.functions.text import MISSING_VALUE
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.normalise import ATTRIBUTES
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize

OFFERS = "offers"


@dataclass(frozen=True)
class QualityCheck:
    """A not-null check on a column of the offers or of an attribute table.

    If `accepted` is set, the column must instead be null or hold one of those values.
    """

    table: str
    column: str
    accepted: Sequence[str | int] | None = None
    ignore_case: bool = False

    @property
    def name(self) -> str:
        """The name under which failures are reported."""
        return f"{'not_null' if self.accepted is None else 'accepted_values'}_{self.column}"

    def fails(self, value: Column) -> Column:
        """Return a predicate that is true when the value fails the check."""
        if self.accepted is None:
            return value.isNull()
        is_unexpected = ~value.isin(*self.accepted)
        if self.ignore_case:
            return is_unexpected & ~upper(value).isin(*map(str.upper, self.accepted))
        return is_unexpected


NOT_NULL_CHECKS = (
    QualityCheck(OFFERS, "source_offer_id"),
    QualityCheck(OFFERS, "offer_date"),
    QualityCheck("technologies", "technology_name"),
    QualityCheck("technologies", "requirement_type_id"),
    QualityCheck("requirements", "requirement_text"),
    QualityCheck("requirements", "requirement_type_id"),
    QualityCheck("benefits", "benefit_name"),
    QualityCheck("contracts", "contract_name"),
    QualityCheck("modes", "mode_name"),
    QualityCheck("schedules", "schedule_name"),
    QualityCheck("specs", "specialization_name"),
    QualityCheck("responsibilities", "responsibility_text"),
)

ACCEPTED_VALUE_CHECKS = (
    QualityCheck(
        "requirements", "requirement_type_id", (labels.REQUIRED, labels.OPTIONAL)
    ),
    QualityCheck(
        "technologies", "requirement_type_id", (labels.REQUIRED, labels.OPTIONAL)
    ),
    QualityCheck("modes", "mode_name", (*labels.MODES, MISSING_VALUE)),
    QualityCheck("schedules", "schedule_name", tuple(labels.SCHEDULE_RULES)),
    QualityCheck(
        "contracts",
        "contract_name",
        (*labels.CONTRACT_RULES, MISSING_VALUE),
        ignore_case=True,
    ),
    QualityCheck(
        "salaries",
        "contract_type",
        (*labels.CONTRACT_RULES, labels.ANY_CONTRACT),
        ignore_case=True,
    ),
    QualityCheck("salaries", "currency", (labels.HOME_CURRENCY,), ignore_case=True),
    QualityCheck("salaries", "period", labels.PERIODS, ignore_case=True),
)

KEY_CHECKS = tuple(
    QualityCheck(OFFERS, column) for column in ("offer_id", "portal", "bronze_file_id")
)

GATE_CHECKS = KEY_CHECKS + NOT_NULL_CHECKS + ACCEPTED_VALUE_CHECKS


def widened(
    checks: Sequence[QualityCheck], extra_values: Iterable[tuple[str, str, str]]
) -> tuple[QualityCheck, ...]:
    """Return the checks with extra accepted values, given as (table, column, value) strings."""
    accepted_by_column = {
        (check.table, check.column): check.accepted
        for check in checks
        if check.accepted
    }
    for table, column, value in extra_values:
        if not (accepted := accepted_by_column.get((table, column))):
            raise ValueError(f"the gate has no list of values for {table}.{column}")
        accepted_by_column[table, column] = (*accepted, type(accepted[0])(value))
    return tuple(
        (
            replace(check, accepted=accepted_by_column[check.table, check.column])
            if check.accepted
            else check
        )
        for check in checks
    )


def find_violations(
    silver: Silver, checks: Sequence[QualityCheck], keep: Sequence[str] = ()
) -> DataFrame:
    """Return table_name, test_name, row_id, bad_value and the `keep` columns per failing value.

    `row_id` is the child row's id, or the offer's id if the attribute is an array on the offer.
    """
    return union_all(
        _explode_failures(
            silver.child_tables.get(table, silver.offers), table, table_checks
        ).selectExpr(
            "table_name",
            "test_name",
            f"{silver.child_key(table)} AS row_id",
            "bad_value",
            *keep,
        )
        for table, table_checks in _group_checks_by_table(silver, checks).items()
    )


def failure_rows(
    silver: Silver, checks: Sequence[QualityCheck] = GATE_CHECKS
) -> DataFrame:
    """Return the failing values of dated offers, as in `find_violations`, with the offer header.

    Offers with a duplicate key also fail, and are identified only by that key and their date.

    Failures from all child tables are materialized and then joined to the offers once. As long as
    they are few, Spark broadcasts them and the offer headers are not shuffled.
    """
    silver = silver.dated()
    header_cols = "offer_date", "offer_id", "portal", "source_offer_id", "url"
    checks_by_table = _group_checks_by_table(silver, checks)
    failure_dfs = []
    if offer_checks := checks_by_table.pop(OFFERS, None):
        violations = _explode_failures(silver.offers, OFFERS, offer_checks)
        failure_dfs.append(violations.withColumn("row_id", col("offer_id")))
    if child_checks := [check for group in checks_by_table.values() for check in group]:
        violations = materialize(
            find_violations(silver, child_checks, keep=["offer_id"])
        )
        failure_dfs.append(
            violations.join(silver.offers.select(*header_cols), "offer_id")
        )
    output_cols = *header_cols, "table_name", "test_name", "row_id", "bad_value"
    duplicate_keys = (
        silver.offers.groupBy("offer_date", "offer_id")
        .count()
        .where("count > 1 AND offer_id IS NOT NULL")
        .withColumn(
            "row_id", explode(array_repeat("offer_id", col("count").cast("int")))
        )
        .select(
            "offer_date",
            "offer_id",
            *_check_name_columns(OFFERS, "unique_offer_id"),
            "row_id",
        )
    )
    violations = union_all(df.select(*output_cols) for df in failure_dfs)
    return violations.unionByName(duplicate_keys, allowMissingColumns=True)


def count_failures(failures: DataFrame) -> DataFrame:
    """Count the `failure_rows` per date, table and check."""
    grouped = failures.groupBy("offer_date", "table_name", "test_name")
    return grouped.agg(count("*").alias("failures"))


def gate_failures(
    silver: Silver, checks: Sequence[QualityCheck] = GATE_CHECKS
) -> DataFrame:
    """Run the checks and count the failures per date, table and check."""
    return count_failures(failure_rows(silver, checks))


def evaluate_quality_gate(offers: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the offer count, `gate_failures` total and `passed` flag for each date with offers."""
    return (
        offers.where("offer_date IS NOT NULL")
        .selectExpr("offer_date", "1 AS offers", "0 AS failures")
        .union(failures.selectExpr("offer_date", "0", "failures"))
        .groupBy("offer_date")
        .agg(F.sum("offers").alias("offers"), F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def find_duplicate_offers(offers: DataFrame) -> DataFrame:
    """Return every offer that shares its portal, source_offer_id and offer_date with another."""
    key_cols = ["portal", "source_offer_id", "offer_date"]
    duplicate_keys = (
        offers.groupBy(key_cols).agg(count("*").alias("copies")).where("copies > 1")
    )
    return offers.join(materialize(duplicate_keys), key_cols).select(
        "offer_id", *key_cols, "copies"
    )


def find_orphan_rows(
    silver: Silver, audit: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return child rows without an offer, and offers without a load or a known portal."""
    offers = silver.offers
    relationships = [
        (
            OFFERS,
            offers,
            "bronze_file_id",
            audit.selectExpr("file_id AS bronze_file_id"),
        ),
        (OFFERS, offers, "portal", dimensions.ids("portal", "portal")),
        *(
            (table, child_df, "offer_id", offers)
            for table, child_df in silver.child_tables.items()
        ),
    ]
    return union_all(
        child_df.join(parent_df, foreign_key, "left_anti").select(
            *_check_name_columns(table, f"relationships_{foreign_key}"),
            col(silver.child_key(table)).alias("row_id"),
        )
        for table, child_df, foreign_key, parent_df in relationships
    )


def _group_checks_by_table(
    silver: Silver, checks: Iterable[QualityCheck]
) -> dict[str, list[QualityCheck]]:
    """Group checks by the table to scan: a child table, or the offers with their array columns."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.table if check.table in silver.child_tables else OFFERS].append(
            check
        )
    return groups


def _explode_failures(
    df: DataFrame, table: str, checks: Sequence[QualityCheck]
) -> DataFrame:
    """Explode `df` into one row per value that fails a check, in a single scan."""
    any_failed, check_results = lit(False), []
    for check in checks:
        has_failure, bad_values = _build_check_expressions(check, table)
        any_failed |= has_failure
        string_values = bad_values.cast("array<string>").alias("bad_values")
        check_results.append(
            struct(*_check_name_columns(check.table, check.name), string_values)
        )
    return (
        df.where(any_failed)
        .select("*", inline(array(*check_results)))
        .withColumn("bad_value", explode("bad_values"))
    )


def _build_check_expressions(check: QualityCheck, table: str) -> tuple[Column, Column]:
    """Return a predicate for rows that fail the check, and an array of their failing values."""
    if check.table == table:
        has_failure = check.fails(col(check.column))
        return has_failure, when(has_failure, array(check.column))
    is_scalar_array = ATTRIBUTES[check.table].element is not None
    values = col(check.table if is_scalar_array else f"{check.table}.{check.column}")
    return exists(values, check.fails), F.filter(values, check.fails)


def _check_name_columns(table: str, check_name: str) -> list[Column]:
    return [expr(f"'{table}' AS table_name"), expr(f"'{check_name}' AS test_name")]
