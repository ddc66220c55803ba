-- Like refreshed_dates, after the waiting files have been added to the raw tables and the audit log.
WITH new_loads AS MATERIALIZED (
    SELECT -row_number() OVER (ORDER BY file_name) AS file_id, * FROM {{file_load_audit}}
),
ids AS (SELECT file_name, file_id AS source_file_id FROM new_loads),
loads AS (FROM audit_file_log UNION ALL BY NAME FROM new_loads),
pracuj AS MATERIALIZED (FROM raw_offers_pracuj
    UNION ALL BY NAME SELECT -record_id AS raw_id, * FROM {{load_pracuj}} NATURAL JOIN ids),
nofluff AS MATERIALIZED (FROM raw_offers_nofluff
    UNION ALL BY NAME SELECT -record_id AS raw_id, * FROM {{load_nofluff}} NATURAL JOIN ids),
joinit AS MATERIALIZED (FROM raw_offers_joinit
    UNION ALL BY NAME SELECT -record_id AS raw_id, * FROM {{load_joinit}} NATURAL JOIN ids),
protocol AS MATERIALIZED (FROM raw_offers_protocol
    UNION ALL BY NAME SELECT -record_id AS raw_id, * FROM {{load_protocol}} NATURAL JOIN ids)
FROM (
    WITH audit_file_log AS (FROM loads),
    raw_offers_pracuj AS (FROM pracuj), raw_offers_nofluff AS (FROM nofluff),
    raw_offers_joinit AS (FROM joinit), raw_offers_protocol AS (FROM protocol)
    FROM {{refreshed_dates}}
)
