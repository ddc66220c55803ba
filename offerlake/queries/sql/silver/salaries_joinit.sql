-- One range per pay text that opens with a positive amount; the contract follows the amounts.
WITH contracts(place, label, words) AS (VALUES
    (1, 'B2B', 'b2b'),
    (2, 'UoP', 'permanent|uop|employm'),
    (3, 'Umowa zlecenie', 'mandate|zlecen'),
    (4, 'Umowa o staż', 'internship|staż|praktyki'),
    (5, 'Umowa na zastępstwo', 'zastępstwo'),
    (6, 'Umowa o dzieło', 'specific')
), stated AS (
    SELECT *, split(text, ' - ') AS parts, lower(text) AS terms,
           [try_cast(array_to_string(regexp_extract_all(part, '[\d.]'), '') AS DECIMAL(20, 4))
            FOR part IN if(regexp_matches(text, '\d\s+-\s+\d'),
                           [parts[1], split(parts[2], 'PLN')[1]], split(text, 'PLN')[:1])] AS amounts,
           nullif(trim(parts[len(amounts) + 1], ' '), '') AS contract
    FROM (SELECT raw_id, unnest(salary) AS text, generate_subscripts(salary, 1) - 1 AS item_index
          FROM raw_offers_joinit
          WHERE len([item FOR item IN salary IF contains(upper(item), 'N/A')]) = 0)
)
SELECT raw_id, item_index::INT AS item_index,
       coalesce((SELECT min_by(label, place) FROM contracts WHERE regexp_matches(lower(contract), words)),
                contract) AS contract_type,
       amounts[1] AS salary_min, coalesce(amounts[2], amounts[1]) AS salary_max, 'PLN' AS currency,
       CASE WHEN contains(terms, 'per hour') THEN if(amounts[1] < 1000, 'HOURLY', NULL)
            WHEN contains(terms, 'per month') THEN 'MONTHLY'
            WHEN contains(terms, 'per day') THEN 'DAILY'
            WHEN contains(terms, 'per year') THEN 'ANNUALLY' END AS period,
       if(regexp_matches(terms, 'plnnet|b2b'), 'NETTO', 'BRUTTO') AS salary_type
FROM stated
WHERE text[1] BETWEEN '0' AND '9' AND amounts[1] > 0
