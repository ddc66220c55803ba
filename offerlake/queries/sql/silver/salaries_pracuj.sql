-- The amounts in the first pay text and the terms in the second.
WITH contracts(place, label, words) AS (VALUES
    (1, 'B2B', 'b2b'),
    (2, 'UoP', '(?s)contra.*employm|umow.*pracę'),
    (3, 'Umowa zlecenie', 'zlecenie|mandate'),
    (4, 'Umowa na zastępstwo', 'zastępstwo|replacem|substitution'),
    (5, 'Umowa o staż', 'staż|praktyki|internsh'),
    (6, 'Umowa o dzieło', 'dzieło|dzielo')
), stated AS (
    SELECT raw_id, lower(salary_info[2]) AS terms,
           nullif(trim(split(salary_info[2], '| ')[2], ' '), '') AS contract,
           [try_cast(translate(array_to_string(regexp_extract_all(part, '[\d,]'), ''), ',', '.') AS DECIMAL(20, 4))
            FOR part IN split(trim(salary_info[1], ' '), ' – ')[:2]] AS amounts
    FROM raw_offers_pracuj
    WHERE trim(salary_info[1], ' ') != '' AND NOT list_contains(salary_info, 'N/A')
)
SELECT raw_id,
       coalesce((SELECT min_by(label, place) FROM contracts WHERE regexp_matches(lower(contract), words)),
                contract) AS contract_type,
       amounts[1] AS salary_min, amounts[-1] AS salary_max, 'PLN' AS currency,
       if(regexp_matches(terms, 'godz|hr\.'), if(amounts[1] < 1000, 'HOURLY', NULL),
          if(regexp_matches(terms, 'mth|mies'), 'MONTHLY', NULL)) AS period,
       if(contains(terms, 'net'), 'NETTO', if(regexp_matches(terms, 'brutto|gross'), 'BRUTTO', NULL)) AS salary_type
FROM stated
