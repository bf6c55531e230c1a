-- uses: covisit_edges
WITH RECURSIVE corners AS MATERIALIZED (
    SELECT e.src, e.dst, a.dst AS apex
    FROM covisit_edges e
    JOIN covisit_edges a ON a.src = e.src
    JOIN covisit_edges b ON b.src = e.dst AND b.dst = a.dst
), peeling AS (
    -- Each step raises k as far as it must, and takes away the edges that the next truss lacks.
    SELECT src, dst, 2 AS k, true AS stays FROM covisit_edges
    UNION ALL
    SELECT src, dst, greatest(k, min(support) OVER () + 2)::INTEGER AS raised, support > raised - 2
    FROM (
        SELECT e.src, e.dst, e.k, count(*) FILTER (a.stays AND b.stays) AS support
        FROM peeling e
        LEFT JOIN corners c ON c.src = e.src AND c.dst = e.dst
        LEFT JOIN peeling a ON a.src = e.src AND a.dst = c.apex
        LEFT JOIN peeling b ON b.src = e.dst AND b.dst = c.apex
        WHERE e.stays
        GROUP BY ALL
    )
), trusses AS MATERIALIZED (
    SELECT mall_id, src, dst, weight, k AS truss_no, unnest(range(2, k + 1)) AS level
    FROM covisit_edges JOIN peeling USING (src, dst)
    WHERE NOT stays
), reached AS (
    SELECT level, src, src AS origin FROM trusses
    UNION
    SELECT level, dst, origin FROM reached JOIN trusses USING (level, src) WHERE origin < dst
), grouped AS (
    FROM trusses
    JOIN (SELECT level, src, min(origin) AS group_id FROM reached GROUP BY ALL) USING (level, src)
)
SELECT mall_id, src AS store_a, dst AS store_b,
       (SELECT count(*) FROM corners c WHERE c.src = g.src AND c.dst = g.dst) AS n_triangles,
       truss_no, group_id, count(DISTINCT src) OVER own AS group_size,
       (sum(weight) OVER own // 2)::BIGINT AS group_weight
FROM grouped g
WINDOW own AS (PARTITION BY level, group_id)
QUALIFY src < dst AND level = truss_no
