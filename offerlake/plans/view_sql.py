"""SQL definitions of the warehouse views.

Views are defined as SQL strings rather than DataFrames so that every query resolves them again.
A stored table is referenced as `stored_<table>` and its files as `files_<table>`; `views` provides
these along with the `SUBQUERIES`. Each diagnostic view returns the same rows as the corresponding
function in `operators.findings`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from offerlake.functions.labels import MODES, SCHEDULE_RULES
from offerlake.functions.text import MISSING_VALUE, ASCII_EQUIVALENTS, POLISH_LETTERS
from offerlake.operators.audit import ACCEPTED_STATUSES
from offerlake.operators.dimensions import (
    ANCHOR_SQL,
    LIKE_SQL,
    SUBSTRINGS_SQL,
    TERM_COLUMNS,
)
from offerlake.operators.findings import SALARY_FIELDS
from offerlake.operators.normalise import ATTRIBUTES, STAGED_COLUMNS
from offerlake.operators.runs import PENDING, START
from offerlake.portals import PORTALS, Portal
from offerlake.sources.usage import TOTAL, size_text

SUBQUERIES = {
    "member_terms": f"SELECT {', '.join(TERM_COLUMNS)} FROM stored_dim_members"
}


def _union_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _bronze_sql(columns: str) -> str:
    """Build SQL for all raw rows, audited or not. `columns` may reference `portal` attributes."""
    return _union_sql(
        f"""SELECT '{name}' AS portal, {columns.format(portal=portal)} FROM (
            SELECT *, date(loaded_at) AS load_date FROM all_raw_offers_{name})"""
        for name, portal in PORTALS.items()
    )


def _staging_sql(portal: Portal) -> str:
    cleaned = {
        name: f"nullif(trim({source}), '')" for name, source in portal.staged.items()
    }
    texts = (
        f"{cleaned.get(name, 'string(NULL)')} AS {name}" for name in STAGED_COLUMNS
    )
    arrays = (
        f"raw.{name} AS {name}{'_list' if name in STAGED_COLUMNS else ''}"
        for name, data_type in portal.fields.items()
        if data_type.startswith("array")
    )
    return f"""
        SELECT portal, raw_id, file_id AS bronze_file_id, file_date AS offer_date,
            offer_id AS source_offer_id, {", ".join(texts)}, url, raw.loaded_at, {", ".join(arrays)}
        FROM all_raw_offers_{portal.name} raw JOIN stored_audit_file_log ON source_file_id = file_id
        WHERE portal = '{portal.name}' AND status IN {ACCEPTED_STATUSES} AND file_date IS NOT NULL"""


def _attribute_sql(kind: str) -> str:
    element = ATTRIBUTES[kind].element
    explode_expr = f"explode({kind}) AS {element}" if element else f"inline({kind})"
    return f"SELECT offer_id, offer_date, {explode_expr} FROM stored_offers"


def _matching_sql(relation: str, dimension: str) -> str:
    """Build SQL for the `text` values that match a pattern, as in `Dimensions.join_terms`."""
    return f"""
        SELECT text
        FROM (SELECT text, explode({SUBSTRINGS_SQL}) AS anchor
              FROM (SELECT DISTINCT text FROM {relation}))
        JOIN (SELECT {ANCHOR_SQL} AS anchor, {LIKE_SQL} AS pattern
              FROM member_terms WHERE dim_name = '{dimension}') USING (anchor)
        WHERE text LIKE pattern"""


def _unmatched_sql(kind: str, dimension: str) -> str:
    name_col = f"{dimension}_name"
    return f"""
        WITH counts AS (
            SELECT offer_date, {name_col}, lower({name_col}) AS text, count(*) AS cnt
            FROM ({_attribute_sql(kind)}) WHERE offer_date IS NOT NULL AND {name_col} IS NOT NULL
            GROUP BY offer_date, {name_col})
        SELECT offer_date, {name_col}, cnt,
            row_number() OVER (PARTITION BY offer_date ORDER BY cnt DESC, {name_col}) AS day_rank
        FROM counts ANTI JOIN ({_matching_sql("counts", dimension)}) USING (text)"""


def _rejected_sql(by_city: bool) -> str:
    checks = {
        "spec": "portal != 'protocol' AND (portal != 'pracuj' OR size(nvl(specs, array())) > 0)",
        "level": "true",
        "mode": "true",
        "contract": """(portal != 'joinit' OR size(nvl(contracts, array())) > 0)
            AND (portal != 'nofluff' OR size(nvl(salaries, array())) > 0)""",
    }
    match_queries = ["""SELECT offer_id, offer_date, dim_name FROM (
            SELECT *, explode(texts) AS term FROM (
                SELECT offer_id, offer_date, stack(4, 'spec', specs, 'level', levels, 'mode', modes,
                    'contract', contracts) AS (dim_name, texts) FROM stored_offers))
        SEMI JOIN member_terms USING (dim_name, term)"""]
    if by_city:
        checks["location"] = "true"
        cities_sql = f"""(
            SELECT *, translate(lower(trim(city)), '{POLISH_LETTERS}', '{ASCII_EQUIVALENTS}') AS text
            FROM ({_attribute_sql("locations")}))"""
        match_queries.append(
            f"""SELECT offer_id, offer_date, 'location'
            FROM {cities_sql} SEMI JOIN ({_matching_sql(cities_sql, "location")}) USING (text)"""
        )
    flag_columns = (
        f"NOT nvl(array_contains(found, '{kind}'), false) AND {is_required} AS missing_{kind}"
        for kind, is_required in checks.items()
    )
    return f"""
        SELECT * FROM (
            SELECT offer_id, offer_date, portal, source_offer_id, url, title, company_name,
                {", ".join(flag_columns)}
            FROM stored_offers LEFT JOIN (
                SELECT offer_id, offer_date, collect_set(dim_name) AS found
                FROM ({_union_sql(match_queries)}) GROUP BY offer_id, offer_date)
            USING (offer_id, offer_date))
        WHERE offer_date IS NOT NULL AND ({" OR ".join(f"missing_{kind}" for kind in checks)})"""


def build_size_views(tables: Mapping[str, Iterable[str]]) -> dict[str, str]:
    """Build a view of table sizes in bytes for each given layer, plus a view of their totals."""
    queries = {
        layer: _union_sql(
            f"SELECT '{name}' AS table_name, nvl(sum(length), 0) AS size_bytes FROM files_{name}"
            for name in table_names
        )
        for layer, table_names in tables.items()
    }
    unioned = _union_sql(
        f"SELECT '{layer}' AS name, * FROM ({queries[layer]})" for layer in tables
    )
    queries[TOTAL] = f"""
        SELECT nvl(name, '{TOTAL}') AS layer, sum(size_bytes) AS size_bytes
        FROM ({unioned}) GROUP BY ROLLUP (name)"""
    return {
        f"v_{layer.lower()}_obj_sizes": f"SELECT *, {size_text('size_bytes')} FROM ({query})"
        for layer, query in queries.items()
    }


STAGING_VIEWS = {
    f"stg_{name}": _staging_sql(portal) for name, portal in PORTALS.items()
}
ATTRIBUTE_VIEWS = {f"offer_{kind}": _attribute_sql(kind) for kind in ATTRIBUTES}

_SCHEDULE_PATTERNS = tuple(
    f"%{token}%" for tokens in SCHEDULE_RULES.values() for token in tokens
)

BRONZE_DIAGNOSTICS = {
    "missing_fields": f"""
        SELECT * FROM ({_bronze_sql("raw_id, offer_id, load_date, {portal.missing_columns}")})
        WHERE missing_columns != ''""",
    "duplicate_offers": f"""
        SELECT portal, load_date, offer_id, count(*) AS copies
        FROM ({_bronze_sql("load_date, offer_id")}) GROUP BY ALL HAVING copies > 1""",
    "unmapped_schedules": f"""
        SELECT * FROM (
            SELECT portal, raw_id, load_date,
                explode(array_distinct(transform(texts, x -> lower(trim(x))))) AS schedule_text
            FROM ({_bronze_sql("raw_id, load_date, {portal.schedule_texts} AS texts")}))
        WHERE schedule_text NOT IN ('', '{MISSING_VALUE.lower()}')
            AND NOT schedule_text LIKE ANY {_SCHEDULE_PATTERNS}""",
}

SILVER_DIAGNOSTICS = {
    "unmatched_benefits": _unmatched_sql("benefits", "benefit"),
    "unmatched_technologies": _unmatched_sql("technologies", "technology"),
    "unmatched_specs": f"""
        SELECT offer_id, offer_date,
            array_join(sort_array(collect_list(specialization_name)), ', ') AS spec
        FROM ({_attribute_sql("specs")})
        ANTI JOIN member_terms ON dim_name = 'spec' AND term = specialization_name
        WHERE specialization_name IS NOT NULL GROUP BY offer_id, offer_date""",
    "unknown_labels": f"""
        SELECT * FROM (
            SELECT offer_id, offer_date, label_kind, explode(labels) AS label FROM (
                SELECT offer_id, offer_date, stack(3, 'contract', contracts, 'level', levels,
                    'mode', modes) AS (label_kind, labels) FROM stored_offers))
        ANTI JOIN stored_dim_members ON dim_name = label_kind AND member_name = label
        WHERE label_kind = 'level'
            OR label IS NOT NULL AND NOT (label_kind = 'mode' AND label IN {tuple(MODES)})""",
    "incomplete_salaries": f"""
        SELECT item_index, offer_id, offer_date, url, {", ".join(SALARY_FIELDS)}
        FROM (SELECT offer_id, offer_date, url, inline(salaries) FROM stored_offers)
        LEFT JOIN stored_dim_members ON dim_name = 'contract' AND member_name = contract_type
        WHERE {" OR ".join(f"{name} IS NULL" for name in ("member_id", *SALARY_FIELDS))}""",
    "rejected_offers": _rejected_sql(by_city=False),
    "rejected_offers_loc": _rejected_sql(by_city=True),
}

RUN_VIEWS = {
    "run_steps": f"""
        SELECT event_id AS step_id, run_id, step_name, event_time AS start_time,
            closing.event_time AS end_time, nvl(closing.event_type, '{PENDING}') AS status,
            closing.error_details
        FROM (
            SELECT *, last(if(event_type = '{START}', NULL, struct(*)), true) OVER (
                PARTITION BY run_id, step_name ORDER BY event_time DESC, event_id DESC) AS closing
            FROM logged_events)
        WHERE event_type = '{START}'""",
}
