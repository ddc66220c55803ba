-- Frequent sets, grown one technology at a time in name order.
WITH RECURSIVE had AS (
    SELECT *, count(DISTINCT offer_id) OVER () AS n FROM {{technology_members}}
), grown AS (
    SELECT offer_id, [technology] AS items, n FROM had
    UNION ALL
    SELECT offer_id, list_append(items, technology), had.n
    FROM grown JOIN had USING (offer_id)
    WHERE technology > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, technology) >= greatest(2, had.n / 100)
)
SELECT array_to_string(items, ' | ') AS bundle, len(items)::INT AS bundle_size, count(*) AS offers,
       count(*) / n AS support
FROM grown
WHERE len(items) > 1
GROUP BY items, n
