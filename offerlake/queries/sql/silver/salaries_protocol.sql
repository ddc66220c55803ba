-- One range per pay object whose text opens with a positive amount.
WITH contracts(place, label, words) AS (VALUES
    (1, 'B2B', 'b2b'),
    (2, 'UoP', '(?s)umow.*pracę|employm'),
    (3, 'Umowa zlecenie', 'zlecen|mandate'),
    (4, 'Umowa na zastępstwo', 'zastępstwo|replacem'),
    (5, 'Umowa o dzieło', 'dzieło|dzielo'),
    (6, 'Umowa o staż', 'staż|praktyki|internsh')
), stated AS (
    SELECT *, split(item.salary, ' - ') AS parts, lower(item.salary) AS terms,
           trim(item.contract_type, ' ') AS contract,
           [try_cast(array_to_string(regexp_extract_all(part, '[\d.]'), '') AS DECIMAL(20, 4))
            FOR part IN if(regexp_matches(item.salary, '\d\s+-\s+\d'),
                           [parts[1], split(parts[2], 'zł')[1]], split(item.salary, 'zł')[:1])] AS amounts
    FROM (SELECT raw_id, unnest(salary_info) AS item, generate_subscripts(salary_info, 1) - 1 AS item_index
          FROM raw_offers_protocol
          WHERE NOT contains(upper(salary_info::TEXT), 'N/A'))
)
SELECT raw_id, item_index::INT AS item_index,
       coalesce((SELECT min_by(label, place) FROM contracts WHERE regexp_matches(lower(contract), words)),
                contract) AS contract_type,
       amounts[1] AS salary_min, coalesce(amounts[2], amounts[1]) AS salary_max, 'PLN' AS currency,
       if(regexp_matches(terms, 'godz|hr\.'), if(amounts[1] < 1000, 'HOURLY', NULL),
          if(regexp_matches(terms, 'mies|mth'), 'MONTHLY', NULL)) AS period,
       if(regexp_matches(terms, 'net|vat') OR NOT contains(terms, 'brutto') AND contains(lower(contract), 'b2b'),
          'NETTO', 'BRUTTO') AS salary_type
FROM stated
WHERE terms[1] BETWEEN '0' AND '9' AND amounts[1] > 0
