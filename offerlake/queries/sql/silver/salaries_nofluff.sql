-- One range per pay text that opens with a positive amount.
WITH contracts(place, label, words) AS (VALUES
    (1, 'B2B', 'b2b'),
    (2, 'UoP', 'uop|umow.*pracę|employm'),
    (3, 'Umowa zlecenie', 'uz|zlecen'),
    (4, 'Umowa na zastępstwo', 'zastępstwo'),
    (5, 'Umowa o staż', 'staż|praktyki|internsh'),
    (6, 'Umowa o dzieło', 'specific|uod')
), periods(place, label, words, lowest, too_high) AS (VALUES
    (1, 'HOURLY', 'godz|hr\.', 0, 1000),
    (2, 'MONTHLY', 'mies|mth', 1000, 1e17),
    (3, 'DAILY', 'dzien', 0, 1e17),
    (4, 'ANNUALLY', 'rocz', 30000, 1e17)
), stated AS (
    SELECT *, split(text, ' – ') AS parts,
           nullif(array_to_string(regexp_extract_all(
               regexp_extract(text, '\(([^)]+)\)[^(]*$', 1), '[^[:space:]]+'), ' '), '') AS contract,
           [try_cast(translate(array_to_string(regexp_extract_all(part, '[\d,]'), ''), ',', '.') AS DECIMAL(20, 4))
            FOR part IN if(len(parts) > 1, [parts[1], split(parts[2], ' PLN')[1]], split(text, ' PLN')[:1])] AS amounts
    FROM (SELECT raw_id, unnest(salary_info) AS text, generate_subscripts(salary_info, 1) - 1 AS item_index
          FROM raw_offers_nofluff
          WHERE len([item FOR item IN salary_info IF contains(item, 'N/A')]) = 0)
)
SELECT raw_id, item_index::INT AS item_index,
       coalesce((SELECT min_by(label, place) FROM contracts WHERE regexp_matches(lower(contract), words)),
                contract) AS contract_type,
       amounts[1] AS salary_min, coalesce(amounts[2], amounts[1]) AS salary_max,
       coalesce([code FOR code IN ['EUR', 'USD'] IF contains(upper(text), code)][1], 'PLN') AS currency,
       (SELECT first(if(amounts[1] >= lowest AND amounts[1] < too_high, label, NULL) ORDER BY place)
        FROM periods WHERE regexp_matches(lower(text), words)) AS period,
       if(regexp_matches(lower(text), 'b2b|vat|netto'), 'NETTO', 'BRUTTO') AS salary_type
FROM stated
WHERE text[1] BETWEEN '0' AND '9' AND amounts[1] > 0
