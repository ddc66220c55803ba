"""Warehouse run history, derived from step events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    substr,
    substring,
    when,
)

from offerlake.functions.times import (
    duration_text,
    format_local_time,
    to_epoch_minutes,
    seconds_between,
)
from offerlake.operators.audit import ACCEPTED_STATUSES, SUCCESS_STATUSES
from offerlake.operators.landing import select_latest_files
from offerlake.operators.ordering import with_row_number
from offerlake.portals import PORTALS

START = "START"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
SKIPPED = "SKIPPED"
PENDING = "PENDING"
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"

# Steps that fetch or load a portal's file are named `<prefix><portal>`.
SOURCE_PREFIX, LOAD_PREFIX = "scrape_", "load_"
GATE_STEP = "test_silver"

EXCERPT_LENGTH = 800


def build_step_ledger(events: DataFrame) -> DataFrame:
    """Pair each START with the next end event of the same run and step, or mark it PENDING.

    An end event closes all open starts and is ignored if there are none. Duplicate events are
    counted once.
    """
    return _match_end_events(events).where("is_start").drop("is_start")


def _match_end_events(events: DataFrame) -> DataFrame:
    """Map every event to the ledger schema as if it were a start; `is_start` flags actual starts.

    Events are partitioned by minute so that no task has to sort a whole run. The first end event
    after each minute is copied into its partition to close any starts still open there, so an end
    event may appear more than once in the output.
    """
    step_keys = ["run_id", "step_name"]
    end_event = when(
        col("event_type").isin(SUCCESS, ERROR, SKIPPED),
        struct("event_time", "event_id", "event_type", "error_details"),
    )
    events = events.distinct().withColumn("minute", to_epoch_minutes("event_time"))

    later_minutes_window = (
        Window.partitionBy(step_keys)
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_end_events = (
        events.groupBy(*step_keys, "minute")
        .agg(F.min(end_event).alias("end"))
        .withColumn("end", last("end", ignorenulls=True).over(later_minutes_window))
        .where(isnotnull("end"))
        .select(*step_keys, "minute", "end.*")
    )
    lookahead_window = (
        Window.partitionBy(*step_keys, "minute")
        .orderBy(desc("event_time"), desc("event_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(next_end_events)
        .withColumn("closing", last(end_event, ignorenulls=True).over(lookahead_window))
        .selectExpr(
            f"event_type = '{START}' AS is_start",
            "event_id AS step_id",
            *step_keys,
            "event_time AS start_time",
            "closing.event_time AS end_time",
            f"coalesce(closing.event_type, '{PENDING}') AS status",
            "closing.error_details",
        )
    )


def step_timings(steps: DataFrame) -> DataFrame:
    """Number the ledger's steps within each run, adding Warsaw local times and durations."""
    numbered = with_row_number(
        steps.drop("error_details"), ["run_id"], ["start_time", "step_id"]
    )
    seconds = seconds_between("start_time", "end_time")
    return numbered.select(
        "step_id",
        "run_id",
        col("position").cast("int").alias("step_no"),
        "step_name",
        "status",
        format_local_time("start_time").alias("start_local"),
        format_local_time("end_time").alias("end_local"),
        seconds.alias("duration_seconds"),
        duration_text(seconds).alias("duration_text"),
    )


def failed_steps(steps: DataFrame) -> DataFrame:
    """Classify the ledger's failed steps. Only source failures are non-critical."""
    step_name = col("step_name")
    failure_kind = when(_is_source_step(), "SOURCE").when(
        step_name == GATE_STEP, "QUALITY_GATE"
    )
    return steps.where(col("status") == ERROR).select(
        "step_id",
        "run_id",
        "step_name",
        failure_kind.otherwise("CRITICAL").alias("failure_kind"),
        when(_is_source_step(), substr(step_name, lit(len(SOURCE_PREFIX) + 1))).alias(
            "portal"
        ),
        (~_is_source_step()).alias("is_critical"),
        "start_time",
        "end_time",
        "error_details",
    )


def get_run_outcomes(events: DataFrame) -> DataFrame:
    """Return each run's status, duration, step counts and first failure.

    A run is an ERROR if a critical step failed or all its sources did, and a PARTIAL_SUCCESS if
    only some sources did. A failure counts even if a retry succeeded.
    """
    is_step = col("is_start")
    has_failed = is_step & (col("status") == ERROR)
    excerpt = substring("error_details", 1, EXCERPT_LENGTH).alias("excerpt")
    failure = when(has_failed, struct("start_time", "step_id", "step_name", excerpt))
    counts = (
        _match_end_events(events)
        .groupBy("run_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("start_time").alias("end_time"),
            count_if(is_step).alias("total_steps"),
            count_if(has_failed).alias("failed_steps"),
            count_if(is_step & (col("status") == PENDING)).alias("pending_steps"),
            count_if(is_step & _is_source_step()).alias("sources"),
            count_if(_is_source_step() & has_failed).alias("failed_sources"),
            F.min(failure).alias("first_failure"),
        )
    )
    status = (
        when(expr("failed_steps = 0"), SUCCESS)
        .when(
            expr("failed_steps = failed_sources AND failed_sources < sources"),
            PARTIAL_SUCCESS,
        )
        .otherwise(ERROR)
    )
    return counts.select(
        "run_id",
        status.alias("status"),
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        "total_steps",
        "failed_steps",
        "pending_steps",
        col("first_failure.step_name").alias("first_failed_step"),
        col("first_failure.excerpt").alias("error_excerpt"),
    )


def get_daily_loads(received_files: DataFrame, audit: DataFrame) -> DataFrame:
    """Return `has_records` and `is_loaded` for each `portal` and `run_date` with a delivery.

    The flags come from the latest received file or, if there is none, from migrated audit records.
    """
    delivery_keys = ["portal", "file_date"]
    audit = audit.withColumn(
        "is_loaded", col("status").isin(*ACCEPTED_STATUSES, *SUCCESS_STATUSES)
    )
    latest_files = select_latest_files(received_files)
    received_loads = latest_files.join(
        audit.select("file_id", "is_loaded"), "file_id", "left"
    )
    audit_only_loads = audit.join(received_files, delivery_keys, "left_anti").groupBy(
        delivery_keys
    )
    return (
        received_loads.selectExpr(
            *delivery_keys, "records > 0 AS has_records", "is_loaded"
        )
        .union(audit_only_loads.agg(lit(True), bool_or("is_loaded")))
        .withColumnRenamed("file_date", "run_date")
    )


def get_latest_attempts(daily_runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each date."""
    latest_run = max_by(struct(*daily_runs.columns), struct("start_time", "run_id"))
    return daily_runs.groupBy("run_date").agg(latest_run.alias("run")).select("run.*")


def get_daily_step_statuses(
    dates: DataFrame, loads: DataFrame, gate_failures: DataFrame
) -> DataFrame:
    """Return the `status` of each portal's source and load steps, and of the gate, per `run_date`.

    `loads` comes from `get_daily_loads`. A delivery that was not loaded is an ERROR if it has
    records, and SKIPPED otherwise.
    """
    source_status = when(col("is_delivered"), SUCCESS).otherwise(ERROR)
    load_status = when(col("is_loaded"), SUCCESS).when(col("has_records"), ERROR)
    statuses = create_map(
        *(concat(lit(SOURCE_PREFIX), "portal"), source_status),
        *(concat(lit(LOAD_PREFIX), "portal"), load_status.otherwise(SKIPPED)),
    )
    portal_steps = (
        dates.withColumn("portal", explode(lit(list(PORTALS))))
        .join(
            loads.withColumn("is_delivered", lit(True)), ["run_date", "portal"], "left"
        )
        .select("run_date", explode(statuses).alias("step_name", "status"))
    )
    failed_dates = gate_failures.selectExpr(
        "offer_date AS run_date", f"'{ERROR}' AS status"
    ).distinct()
    gate_steps = dates.join(failed_dates, "run_date", "left").fillna(
        {"status": SUCCESS}
    )
    return portal_steps.unionByName(gate_steps.withColumn("step_name", lit(GATE_STEP)))


def get_daily_outcomes(steps: DataFrame) -> DataFrame:
    """Derive each date's overall status from the output of `get_daily_step_statuses`.

    Missing some but not all sources is a PARTIAL_SUCCESS; any other failure is an ERROR.
    """
    step_name = col("step_name")
    has_failed = col("status") == ERROR
    is_critical = expr(
        f"failed_loads > 0 OR NOT gate_passed OR missing_sources = {len(PORTALS)}"
    )
    status = when(is_critical, ERROR).when(col("missing_sources") > 0, PARTIAL_SUCCESS)
    counts = steps.groupBy("run_date").agg(
        count_if(has_failed & _is_source_step()).alias("missing_sources"),
        count_if(has_failed & step_name.startswith(LOAD_PREFIX)).alias("failed_loads"),
        bool_or(~has_failed & (step_name == GATE_STEP)).alias("gate_passed"),
    )
    return counts.withColumn("status", status.otherwise(SUCCESS))


def _is_source_step() -> Column:
    return col("step_name").startswith(SOURCE_PREFIX)
