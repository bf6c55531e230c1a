-- uses: covisit_edges
WITH RECURSIVE votes AS (
    SELECT src, dst, weight FROM covisit_edges
    UNION ALL SELECT src, src, max(weight) FROM covisit_edges GROUP BY src
), sweeps(sweep, store_code, label) AS (
    SELECT DISTINCT 0, src, src FROM covisit_edges
    UNION ALL
    SELECT sweep + 1, dst, first(label ORDER BY total DESC, label)
    FROM (
        SELECT sweep, dst, label, sum(weight) AS total
        FROM sweeps JOIN votes ON store_code = src
        WHERE sweep < 5
        GROUP BY ALL
    )
    GROUP BY sweep, dst
)
SELECT store_code, mall_id, coalesce(label, store_code) AS community,
       count(*) OVER (PARTITION BY coalesce(label, store_code)) AS community_size
FROM stores LEFT JOIN (FROM sweeps WHERE sweep = 5) USING (store_code)
WHERE mall_id IS NOT NULL
