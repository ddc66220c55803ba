"""Expose the warehouse as SQL views that always reflect its current state."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from offerlake.frames import map_concurrently, union_all
from offerlake.operators.admission import get_stored_ids
from offerlake.plans import view_sql
from offerlake.portals import PORTALS, RawTables
from offerlake.sources import live_sql
from offerlake.sources.run_log import run_events_sql
from offerlake.sources.stored_table import StoredTable
from offerlake.sources.warehouse import Warehouse

MEASURED_LAYERS = ("Bronze", "Silver", "Gold")
DIAGNOSTIC_VIEWS = (*view_sql.BRONZE_DIAGNOSTICS, *view_sql.SILVER_DIAGNOSTICS)
SIZE_VIEWS = tuple(view_sql.build_size_views(dict.fromkeys(MEASURED_LAYERS, ())))


def get_view_definitions(warehouse: Warehouse) -> dict[str, str]:
    """Return the SQL of every table, staging, attribute, diagnostic, run and size view by name."""
    table_views = {name: f"SELECT * FROM stored_{name}" for _, name in warehouse.tables}
    for name in (f"raw_offers_{portal}" for portal in PORTALS):
        table_views[
            name
        ] += " SEMI JOIN stored_audit_file_log ON source_file_id = file_id"
    for portal in warehouse.earlier_raw:
        table_views[
            f"raw_offers_{portal}"
        ] += f" UNION ALL SELECT * FROM earlier_{portal}"
    tables_by_layer = {
        layer: [name for table_layer, name in warehouse.tables if table_layer == layer]
        for layer in MEASURED_LAYERS
    }
    return {
        **table_views,
        **view_sql.STAGING_VIEWS,
        **view_sql.ATTRIBUTE_VIEWS,
        **view_sql.BRONZE_DIAGNOSTICS,
        **view_sql.SILVER_DIAGNOSTICS,
        **view_sql.RUN_VIEWS,
        **view_sql.build_size_views(tables_by_layer),
    }


def publish_views(
    warehouse: Warehouse, prefix: str = "", names: Collection[str] | None = None
) -> None:
    """Register all views from `get_view_definitions`, or only `names`, as prefixed temp views.

    Each query resolves the latest table versions, so it sees data committed by any writer.
    The first time a table is published, a zero-row file is written to it.
    """
    definitions = get_view_definitions(warehouse)
    subquery_builders = _get_subquery_builders(warehouse, prefix)

    def create_view(name: str) -> None:
        ctes: dict[str, str] = {}

        def collect_ctes(query: str) -> None:
            for cte_name in sorted(
                set(re.findall(r"(?:FROM|JOIN) (\w+)", query))
                & subquery_builders.keys()
            ):
                if cte_name not in ctes:
                    collect_ctes(cte_sql := subquery_builders[cte_name]())
                    ctes[cte_name] = cte_sql

        collect_ctes(definitions[name])
        with_clause = ", ".join(
            f"{cte_name} AS ({cte_sql})" for cte_name, cte_sql in ctes.items()
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS "
            f"WITH {with_clause} SELECT * FROM ({definitions[name]})"
        )

    map_concurrently(
        warehouse.spark, create_view, definitions if names is None else names
    )


def count_findings_per_day(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Count findings per published diagnostic view and date, with the number of rows checked."""

    def count_findings(
        names: Iterable[str], date_column: str, checked_df: DataFrame
    ) -> DataFrame:
        findings = union_all(
            df.select("view_name", date_column)
            for df in _read_views(warehouse, prefix, names)
        )
        totals = checked_df.groupBy(date_column).agg(count("*").alias("offers_checked"))
        return (
            findings.groupBy("view_name", date_column)
            .agg(count("*").alias("findings"))
            .join(totals, date_column)
            .selectExpr(
                "view_name",
                f"{date_column} AS report_date",
                "findings",
                "offers_checked",
            )
        )

    bronze_ids = get_stored_ids(_read_all_bronze(warehouse)).withColumnRenamed(
        "stored_on", "load_date"
    )
    silver_counts = count_findings(
        view_sql.SILVER_DIAGNOSTICS, "offer_date", warehouse.offers.read()
    )
    return count_findings(view_sql.BRONZE_DIAGNOSTICS, "load_date", bronze_ids).union(
        silver_counts
    )


def summarise_staging_and_size_views(
    warehouse: Warehouse, prefix: str = ""
) -> DataFrame:
    """Return one row of current summary metrics per published staging and size view."""
    staging_summaries = (
        df.agg(
            lit(name).alias("view_name"),
            count("*").alias("staged_rows"),
            count_distinct("company_name").alias("companies"),
            F.max("offer_date").alias("latest_date"),
        )
        for name, df in zip(
            view_sql.STAGING_VIEWS,
            _read_views(warehouse, prefix, view_sql.STAGING_VIEWS),
        )
    )
    *layer_sizes, total_sizes = _read_views(warehouse, prefix, SIZE_VIEWS)
    sizes = [*layer_sizes, total_sizes.where(col("layer") == view_sql.TOTAL)]
    sizes = union_all(df.select("view_name", "size_bytes") for df in sizes)
    sizes = sizes.groupBy("view_name").agg(F.sum("size_bytes").alias("size_bytes"))
    return union_all(staging_summaries).unionByName(sizes, allowMissingColumns=True)


def _read_views(
    warehouse: Warehouse, prefix: str, names: Iterable[str]
) -> list[DataFrame]:
    """Read published views and add a `view_name` column to each. File listing runs concurrently."""

    def read_view(name: str) -> DataFrame:
        return warehouse.spark.table(f"{prefix}{name}").withColumn(
            "view_name", lit(name)
        )

    return map_concurrently(warehouse.spark, read_view, names)


def _get_subquery_builders(
    warehouse: Warehouse, prefix: str
) -> dict[str, Callable[[], str]]:
    """Map each relation referenced by the view definitions to a function that builds its SQL."""

    def initialise_and_build_sql(
        build_sql: Callable[[StoredTable], str], table: StoredTable
    ) -> str:
        live_sql.initialise_table(table)
        return build_sql(table)

    subqueries = dict(view_sql.SUBQUERIES)
    for portal, table in warehouse.bronze.items():
        subqueries[f"all_raw_offers_{portal}"] = (
            f"SELECT * FROM stored_raw_offers_{portal}"
        )
        if portal in warehouse.earlier_raw:
            view_name = f"{prefix}given_raw_offers_{portal}"
            warehouse.earlier_raw[portal].select(
                table.schema.names
            ).createOrReplaceTempView(view_name)
            subqueries[f"earlier_{portal}"] = f"SELECT * FROM {view_name}"
            subqueries[
                f"all_raw_offers_{portal}"
            ] += f" UNION ALL SELECT * FROM earlier_{portal}"

    builders = {name: partial(str, query) for name, query in subqueries.items()}
    builders["logged_events"] = partial(
        run_events_sql, warehouse.spark, warehouse.run_events_path
    )
    for (_, name), table in warehouse.tables.items():
        builders[f"stored_{name}"] = partial(
            initialise_and_build_sql, live_sql.rows_sql, table
        )
        builders[f"files_{name}"] = partial(
            initialise_and_build_sql, live_sql.files_sql, table
        )
    return builders


def _read_all_bronze(warehouse: Warehouse) -> RawTables:
    """Read all raw rows, regardless of their load's audit status."""
    raw_tables = {portal: table.read() for portal, table in warehouse.bronze.items()}
    return raw_tables | {
        name: df.unionByName(raw_tables[name])
        for name, df in warehouse.earlier_raw.items()
    }
