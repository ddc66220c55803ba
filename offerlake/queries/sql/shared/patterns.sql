-- Each member's distinct patterns; usable is null for one that ends in a lone backslash.
SELECT *, if(len(regexp_extract(pattern, '\\*$')) % 2 = 0, pattern, NULL) AS usable
FROM (SELECT dim_name, member_id, member_name, unnest(list_distinct(like_patterns)) AS pattern
      FROM dim_members WHERE dim_name IN ('technology', 'benefit', 'location'))
