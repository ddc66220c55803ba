-- Silver as built from the raw tables, with every kind of attribute as a list.
WITH levels AS (SELECT portal, raw_id, list(level_name) AS levels FROM {{offer_levels}} GROUP BY ALL),
modes AS (SELECT portal, raw_id, list(mode_name) AS modes FROM {{offer_modes}} GROUP BY ALL),
contracts AS (SELECT portal, raw_id, list(contract_name) AS contracts FROM {{offer_contracts}} GROUP BY ALL),
schedules AS (SELECT portal, raw_id, list(schedule_name) AS schedules FROM {{offer_schedules}} GROUP BY ALL),
specs AS (SELECT portal, raw_id, list(specialization_name) AS specs FROM {{offer_specs}} GROUP BY ALL),
locations AS (SELECT portal, raw_id, list(t) AS locations FROM {{offer_locations}} t GROUP BY ALL),
technologies AS (SELECT portal, raw_id, list(t) AS technologies FROM {{offer_technologies}} t GROUP BY ALL),
benefits AS (SELECT portal, raw_id, list(benefit_name) AS benefits FROM {{offer_benefits}} GROUP BY ALL),
requirements AS (SELECT portal, raw_id, list(t) AS requirements FROM {{offer_requirements}} t GROUP BY ALL),
duties AS (
    SELECT portal, raw_id, list(responsibility_text) AS responsibilities
    FROM {{offer_responsibilities}} GROUP BY ALL),
salaries AS (SELECT portal, raw_id, list(t) AS salaries FROM {{offer_salaries}} t GROUP BY ALL)
SELECT offer_key AS offer_id, *
FROM {{offer_headers}}
NATURAL LEFT JOIN levels NATURAL LEFT JOIN modes NATURAL LEFT JOIN contracts
NATURAL LEFT JOIN schedules NATURAL LEFT JOIN specs NATURAL LEFT JOIN locations
NATURAL LEFT JOIN technologies NATURAL LEFT JOIN benefits NATURAL LEFT JOIN requirements
NATURAL LEFT JOIN duties NATURAL LEFT JOIN salaries
