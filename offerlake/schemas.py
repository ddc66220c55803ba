"""Explicit schemas for the input and warehouse tables.

Raw table schemas are defined per portal; see `offerlake.portals`.
"""

MONEY = "decimal(20,4)"

LANDING_FILES = "file_name string, arrived_at timestamp_ntz"
LANDING_RECORDS = "record_id bigint, file_name string, body string"
QUARANTINED_FILES = f"{LANDING_FILES}, portal string, file_date date, path string"
RECEIVED_FILES = """
    file_id bigint, file_name string, portal string, file_date date, arrived_at timestamp_ntz,
    delivery_digest bigint, records bigint, stamp string, is_closed boolean
"""
RECEIVED_RECORDS = """
    file_id bigint, file_name string, portal string, file_date date, arrived_at timestamp_ntz,
    record_id bigint, offer_id string, is_object boolean, is_undated boolean, body string
"""

AUDIT_FILE_LOG = """
    file_id bigint, file_name string, portal string, file_date date,
    records_total bigint, records_inserted bigint, records_skipped bigint, records_errors bigint,
    status string, loaded_at timestamp_ntz,
    is_processed_to_silver boolean, processed_to_silver_at timestamp_ntz
"""
# Loads run by the warehouse also record a digest of the delivered content.
STORED_AUDIT = f"{AUDIT_FILE_LOG}, delivery_digest bigint"

_OFFER_FIELDS = """
    portal string, bronze_file_id bigint, source_offer_id string, url string, title string,
    company_name string, offer_date date, created_at timestamp_ntz,
    levels array<string>, modes array<string>, contracts array<string>, schedules array<string>,
    specs array<string>, benefits array<string>, responsibilities array<string>,
    locations array<struct<city string, region string, country string>>,
    requirements array<struct<requirement_text string, requirement_type_id int>>
"""
_TECHNOLOGY_FIELDS = "technology_name string, requirement_type_id int"
_SALARY_FIELDS = f"""
    contract_type string, salary_min {MONEY}, salary_max {MONEY},
    currency string, period string, salary_type string
"""

# Silver with technologies and salaries in child tables.
SILVER_OFFERS = f"offer_id bigint, {_OFFER_FIELDS}"
SILVER_TECHNOLOGIES = f"mention_id bigint, offer_id bigint, {_TECHNOLOGY_FIELDS}"
SILVER_SALARIES = f"salary_id bigint, offer_id bigint, {_SALARY_FIELDS}"

# Silver as stored in the warehouse: every attribute is an array column on the offer row.
NESTED_OFFERS = f"""
    offer_id string, raw_id bigint, {_OFFER_FIELDS},
    technologies array<struct<{_TECHNOLOGY_FIELDS}>>,
    salaries array<struct<item_index int, {_SALARY_FIELDS}>>
"""

# Flattened tables for consumers that do not support arrays.
TECHNOLOGY_TABLE = f"{SILVER_TECHNOLOGIES}, extracted_from_file_id bigint"
SALARY_TABLE = f"""
    portal string, raw_id bigint, item_index int, bronze_file_id bigint, offer_date date,
    source_offer_id string, {_SALARY_FIELDS}
"""

DIM_MEMBERS = """
    member_id bigint, dim_name string, member_name string, like_patterns array<string>,
    spec_aliases array<string>, priority int, region string
"""
CALENDAR = """
    d_date_id int, date_actual date, day int, month int, month_name string, quarter int,
    year int, week int, day_of_week int, is_weekend boolean
"""

_DIMENSION_KEY_FIELDS = (
    "d_spec_id bigint, d_level_id bigint, d_mode_id bigint, d_contract_id bigint"
)
_DEMAND_FIELDS = f"{_DIMENSION_KEY_FIELDS}, total_offers bigint"
_CITY_DEMAND_FIELDS = f"d_location_id bigint, {_DEMAND_FIELDS}"
_SALARY_FACT_FIELDS = f"{_DIMENSION_KEY_FIELDS}, salary_min_median bigint, salary_max_median bigint, offer_count bigint"
_TECHNOLOGY_FACT_FIELDS = "d_technology_id bigint, d_req_type_id bigint, d_spec_id bigint, total_offers bigint"

FACTS = {
    "day_offers": f"d_date_id int, {_DEMAND_FIELDS}",
    "day_offers_loc": f"d_date_id int, {_CITY_DEMAND_FIELDS}",
    "day_technologies": f"d_date_id int, {_TECHNOLOGY_FACT_FIELDS}",
    "day_benefits": "d_date_id int, d_benefit_id bigint, total_offers bigint",
    "day_salaries": f"d_date_id int, {_SALARY_FACT_FIELDS}",
    "month_offers": f"year int, month int, {_DEMAND_FIELDS}",
    "month_offers_loc": f"year int, month int, {_CITY_DEMAND_FIELDS}",
    "month_salaries": f"year int, month int, {_SALARY_FACT_FIELDS}",
    "year_offers": f"year int, {_DEMAND_FIELDS}",
    "year_offers_loc": f"year int, {_CITY_DEMAND_FIELDS}",
    "year_salaries": f"year int, {_SALARY_FACT_FIELDS}",
}

MARKET_DASHBOARD = f"""
    year int, month int, {_DIMENSION_KEY_FIELDS}, month_name string,
    spec_name string, level_name string, mode_name string, contract_name string,
    total_offers bigint, salary_min_median bigint, salary_max_median bigint, salary_rows bigint,
    offers_ratio double, pay_ratio double
"""

FAILURE_ROWS = """
    offer_date date, offer_id string, portal string, source_offer_id string, url string,
    table_name string, test_name string, row_id string, bad_value string
"""
CHANGED_DATES = "offer_date date, portal string"
ACCEPTED_VALUES = "table_name string, column_name string, value string"
DATE_RELEASES = "offer_date date, is_finished boolean"
GATE_FAILURES = "offer_date date, table_name string, test_name string, failures bigint"
WARNING_EXTRACTS = "warning_name string, finding string"

RUN_EVENTS = """
    event_id bigint, run_id bigint, step_name string, event_type string,
    event_time timestamp_ntz, error_details string
"""
STEP_LEDGER = """
    step_id bigint, run_id bigint, step_name string, start_time timestamp_ntz,
    end_time timestamp_ntz, status string, error_details string
"""
RUNS = """
    run_id bigint, status string, start_time timestamp_ntz, end_time timestamp_ntz,
    duration_seconds bigint, total_steps bigint, failed_steps bigint, pending_steps bigint,
    first_failed_step string, error_excerpt string, first_date date, last_date date
"""
DAILY_RUNS = """
    run_date date, missing_sources int, failed_loads int, offers bigint, gate_passed boolean,
    status string, run_id bigint, start_time timestamp_ntz, end_time timestamp_ntz
"""
DAILY_LOADS = "portal string, run_date date, has_records boolean, is_loaded boolean"
DAILY_RUN_STEPS = "run_date date, run_id bigint, step_name string, status string"

BENEFIT_DEMAND = "first_day date, last_day date, d_benefit_id bigint, offers bigint"
LISTING_SPELLS = """
    portal string, offer_id string, first_seen date, last_seen date, days_listed int,
    sightings bigint
"""
CURRENT_OFFERS = """
    portal string, offer_id string, first_seen date, last_seen date, sightings bigint,
    record_id bigint, title string, employer string, file_name string
"""
OFFER_VERSIONS = """
    portal string, offer_id string, version int, valid_from date, valid_to date, days_seen bigint,
    title string, employer string, pay_texts array<string>,
    sightings array<struct<file_date date, file_name string, record_id bigint>>
"""

EMPLOYER_SKETCHES = "d_technology_id bigint, month date, offers bigint, sketch binary"
SEGMENT_PROFILES = (
    "segment int, segment_offers bigint, d_technology_id bigint, share double"
)
