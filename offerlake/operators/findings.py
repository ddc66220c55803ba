"""Data quality checks whose findings need review but do not block the Gold layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    substring,
    to_date,
    when,
)

from offerlake.frames import union_all
from offerlake.functions.labels import MODES
from offerlake.functions.lists import with_pushdown_barrier, is_empty
from offerlake.functions.text import city_key
from offerlake.operators.dimensions import PATTERN_DIMENSIONS, Dimensions
from offerlake.operators.ordering import with_row_number
from offerlake.operators.silver import Silver
from offerlake.portals import Portal, RawTables, union_portals
from offerlake.sources.scratch import materialize

SALARY_FIELDS = (
    "contract_type",
    "salary_min",
    "salary_max",
    "currency",
    "period",
    "salary_type",
)


def missing_fields(raw_tables: RawTables) -> DataFrame:
    """Return raw rows with missing required fields, along with the names of those fields."""

    def get_columns(portal: Portal) -> list[Column | str]:
        return ["raw_id", "offer_id", _load_date(), expr(portal.missing_columns)]

    return union_portals(raw_tables, get_columns).where("missing_columns != ''")


def duplicate_offers(raw_tables: RawTables) -> DataFrame:
    """Return offer ids that are duplicated within a portal and load date."""
    ids = union_portals(raw_tables, lambda _: [_load_date(), "offer_id"])
    return ids.groupBy(ids.columns).agg(count("*").alias("copies")).where("copies > 1")


def unmatched_benefits(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count daily mentions (`cnt`) of each benefit name that matches no pattern."""
    return _get_unmatched_mentions(silver, dimensions, "benefits", "benefit")


def unmatched_technologies(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count daily mentions (`cnt`) of each technology name that matches no pattern."""
    return _get_unmatched_mentions(silver, dimensions, "technologies", "technology")


def with_day_rank(counts: DataFrame, name_column: str) -> DataFrame:
    """Rank unmatched names within each day by descending mention count."""
    bucket = struct(-col("cnt"), substring(name_column, 1, 2))
    ranked = with_row_number(counts, ["offer_date"], [desc("cnt"), name_column], bucket)
    return ranked.selectExpr(
        "offer_date", name_column, "cnt", "int(position) AS day_rank"
    )


def unmatched_specs(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each offer's specialisation names that match no alias, sorted and comma-separated."""
    matched_names = col("spec_matches.text")
    unmatched_names = F.filter(
        "specs", lambda name: ~array_contains(matched_names, name)
    )
    return (
        dimensions.with_matches(offers, "spec")
        .withColumn("unknown", with_pushdown_barrier(unmatched_names))
        .where("size(unknown) > 0")
        .selectExpr(
            "offer_id", "offer_date", "array_join(sort_array(unknown), ', ') AS spec"
        )
    )


def unknown_labels(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return contracts, levels and work modes missing from the dimensions, plus null levels."""
    label_arrays = offers.selectExpr(
        "offer_id",
        "offer_date",
        "stack(3, 'contract', contracts, 'level', levels, 'mode', modes) AS (label_kind, labels)",
    )
    kind, label = col("label_kind"), col("label")
    is_standard_mode = (kind == "mode") & label.isin(*MODES)
    members = dimensions.members.selectExpr(
        "dim_name AS label_kind", "member_name AS label"
    )
    return (
        label_arrays.withColumn("label", explode("labels"))
        .where((kind == "level") | (label.isNotNull() & ~is_standard_mode))
        .join(members, ["label_kind", "label"], "left_anti")
        .select("offer_id", "offer_date", "label_kind", "label")
    )


def find_unlabelled_schedules(silver: Silver) -> DataFrame:
    """Return one row per null entry in an offer's schedules."""
    schedules = silver.children("schedules").where("schedule_name IS NULL")
    return schedules.select("offer_id", "offer_date", "schedule_name")


def incomplete_salaries(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Return salaries with a missing field or an unknown contract type, with the offer URL."""
    return (
        silver.children("salaries")
        .join(dimensions.ids("contract", "contract_type"), "contract_type", "left")
        .where(
            " OR ".join(f"{name} IS NULL" for name in ("d_contract_id", *SALARY_FIELDS))
        )
        .select(
            silver.child_key("salaries"),
            "offer_id",
            "offer_date",
            "url",
            *SALARY_FIELDS,
        )
    )


def rejected_offers(
    silver: Silver, dimensions: Dimensions, *, by_city: bool = False
) -> DataFrame:
    """Return dated offers excluded from the overall or per-city demand fact by a missing dimension.

    Known source limitations are not flagged: protocol has no specialisations, pracuj may omit
    them, joinit may omit the contract, and nofluff only provides contracts with a salary.
    """
    dim_names = ("spec", "level", "mode", "contract") + (
        ("location",) if by_city else ()
    )
    offers = dimensions.with_members(silver.dated().offers, *dim_names)
    portal = col("portal")
    flags = {name: is_empty(f"{name}_ids") for name in dim_names}
    flags["spec"] &= (portal != "protocol") & ~(
        (portal == "pracuj") & is_empty("specs")
    )
    flags["contract"] &= ~((portal == "joinit") & is_empty("contracts"))

    offer_columns = (
        "offer_id",
        "offer_date",
        "portal",
        "source_offer_id",
        "url",
        "title",
        "company_name",
    )
    any_missing = " OR ".join(f"missing_{name}" for name in dim_names)
    flags_struct = struct(
        *(flag.alias(f"missing_{name}") for name, flag in flags.items())
    )
    flagged = offers.withColumn("flags", with_pushdown_barrier(flags_struct))
    candidates = flagged.select(*offer_columns, "flags.*").where(any_missing)

    # Join only the few flagged offers to the salaries.
    offers_with_salary = (
        silver.child_table("salaries")
        .selectExpr("offer_id", "true AS has_pay")
        .distinct()
    )
    is_contract_missing = expr(
        "missing_contract AND (portal != 'nofluff' OR has_pay IS NOT NULL)"
    )
    return (
        candidates.join(offers_with_salary, "offer_id", "left")
        .withColumn("missing_contract", is_contract_missing)
        .where(any_missing)
        .drop("has_pay")
    )


def get_pattern_coverage(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Count each pattern's mentions, spellings, and mentions that also match another member."""
    sources = (
        ("technology", silver.child_table("technologies").select("technology_name")),
        ("benefit", silver.child_table("benefits").select("benefit_name")),
        ("location", silver.child_table("locations").select("city")),
    )
    mentions = union_all(
        df.toDF("spelling").withColumn("dim_name", lit(name)) for name, df in sources
    )
    is_city = col("dim_name") == "location"
    spellings = (
        mentions.groupBy("dim_name", "spelling")
        .count()
        .withColumn(
            "text", when(is_city, city_key("spelling")).otherwise(lower("spelling"))
        )
    )
    # A spelling has at most one row per pattern.
    spelling_window = Window.partitionBy("dim_name", "spelling")
    is_shared = F.min("member_id").over(spelling_window) != F.max("member_id").over(
        spelling_window
    )
    coverage = (
        dimensions.join_terms(spellings)
        .withColumn("shared", when(is_shared, col("count")))
        .groupBy("member_id", "term")
        .agg(
            F.sum("count").alias("mentions"),
            count("*").alias("spellings"),
            F.sum("shared").alias("shared_mentions"),
        )
    )
    patterns = dimensions.terms.where(col("dim_name").isin(*PATTERN_DIMENSIONS))
    return (
        patterns.select("member_id", "term", "dim_name")
        .join(coverage, ["member_id", "term"], "left")
        .withColumnRenamed("term", "pattern")
        .fillna(0)
    )


def _get_unmatched_mentions(
    silver: Silver, dimensions: Dimensions, kind: str, dimension: str
) -> DataFrame:
    """Count unmatched mentions, aggregating first so only these offers' spellings are matched."""
    name_column = f"{dimension}_name"
    mentions = silver.dated().children(kind).where(isnotnull(name_column))
    counts = materialize(
        mentions.groupBy("offer_date", name_column).agg(count("*").alias("cnt"))
    )
    matched = dimensions.match_spellings(counts, name_column, dimension)
    return counts.join(matched, name_column, "left_anti").select(
        "offer_date", name_column, "cnt"
    )


def _load_date() -> Column:
    return to_date("loaded_at").alias("load_date")
