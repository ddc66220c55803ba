-- Each offer's winner by priority and by votes.
WITH votes AS (
    SELECT offer_id, member_id, priority, count(*) AS votes
    FROM (SELECT offer_id, unnest(specs) AS name FROM silver_offers)
    JOIN dim_members ON dim_name = 'spec' AND list_contains(spec_aliases, name)
    GROUP BY ALL
)
SELECT offer_id, first(member_id ORDER BY priority NULLS LAST, member_id) AS priority_spec_id,
       first(member_id ORDER BY votes DESC, priority NULLS LAST, member_id) AS votes_spec_id,
       max(votes) AS match_count, priority_spec_id = votes_spec_id AS agree
FROM votes
GROUP BY 1
