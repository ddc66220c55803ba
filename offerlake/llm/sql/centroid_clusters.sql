-- No bounds: in each round every vector is measured against every centroid.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS n, vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids(round, cluster, c) AS (
    (SELECT 0, row_number() OVER (ORDER BY sha256('3:' || vec_id), v) - 1 AS cluster, v
     FROM vectors QUALIFY cluster < 8)
    UNION ALL
    SELECT round + 1, cluster, list(moved ORDER BY place)
    FROM (
        SELECT round, cluster, place,
            coalesce(floor(avg(x) FILTER (is_nearest))::BIGINT, min(stays)) AS moved
        FROM (
            SELECT round, cluster, is_nearest,
                unnest(v) AS x, unnest(c) AS stays, generate_subscripts(v, 1) AS place
            FROM (SELECT *, 1 = row_number() OVER (PARTITION BY n ORDER BY
                      list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip(v, c)]), cluster
                  ) AS is_nearest
                  FROM vectors, centroids WHERE round < 10))
        GROUP BY ALL)
    GROUP BY round, cluster
), assigned AS (
    SELECT vec_id, cluster, c,
        list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip(v, c)])::BIGINT AS distance
    FROM vectors, centroids WHERE round = 10
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INT AS cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned
