-- Every tested Silver value with the test that it fails, or null.
WITH tested(table_name, column_name, offer_id, row_id, value) AS (
    SELECT unnest(places).t, unnest(places).c, offer_id, offer_id::TEXT, unnest(places).v
    FROM (SELECT offer_id, flatten([
        [{t: 'offers', c: 'source_offer_id', v: source_offer_id}, {t: 'offers', c: 'offer_date', v: offer_date::TEXT}],
        [{t: 'requirements', c: 'requirement_text', v: r.requirement_text} FOR r IN requirements],
        [{t: 'requirements', c: 'requirement_type_id', v: r.requirement_type_id::TEXT} FOR r IN requirements],
        [{t: 'benefits', c: 'benefit_name', v: x} FOR x IN benefits],
        [{t: 'contracts', c: 'contract_name', v: x} FOR x IN contracts],
        [{t: 'modes', c: 'mode_name', v: x} FOR x IN modes],
        [{t: 'schedules', c: 'schedule_name', v: x} FOR x IN schedules],
        [{t: 'specs', c: 'specialization_name', v: x} FOR x IN specs],
        [{t: 'responsibilities', c: 'responsibility_text', v: x} FOR x IN responsibilities]]) AS places
        FROM silver_offers)
    UNION ALL
    SELECT 'technologies', unnest(['technology_name', 'requirement_type_id']), offer_id, mention_id::TEXT,
           unnest([technology_name, requirement_type_id::TEXT])
    FROM silver_technologies
    UNION ALL
    SELECT 'salaries', unnest(['contract_type', 'currency', 'period']), offer_id, salary_id::TEXT,
           unnest([contract_type, currency, period])
    FROM silver_salaries
), judged AS (
    SELECT *, ['b2b', 'uop', 'umowa zlecenie', 'umowa o dzieło', 'umowa o staż', 'umowa na zastępstwo'] AS contracts,
           CASE column_name
               WHEN 'requirement_type_id' THEN value IN ('1', '2')
               WHEN 'mode_name' THEN value IN ('Remote', 'Hybrid', 'Office', 'Mobile', 'N/A')
               WHEN 'schedule_name'
                   THEN value IN ('Pełny etat', 'Część etatu', 'Zlecenie / Freelance', 'Praca tymczasowa', 'Staż')
               WHEN 'contract_name' THEN list_contains(contracts || ['n/a'], lower(value))
               WHEN 'contract_type' THEN list_contains(contracts || ['any'], lower(value))
               WHEN 'currency' THEN lower(value) = 'pln'
               WHEN 'period' THEN lower(value) IN ('monthly', 'hourly', 'daily', 'annually')
           END AS accepted
    FROM tested
)
SELECT table_name, offer_id, row_id, value,
       CASE WHEN value IS NULL AND table_name != 'salaries' THEN 'not_null_'
            WHEN NOT accepted THEN 'accepted_values_' END || column_name AS test_name
FROM judged
