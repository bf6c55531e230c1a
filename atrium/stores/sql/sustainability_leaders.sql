-- uses: stores, ratings
WITH ranked AS (
    SELECT store_code, bl1_label, sri_score, count(*) OVER peers AS n_peers,
           median(sri_score) OVER peers AS peer_median,
           rank() OVER (peers ORDER BY sri_score) - 1 AS n_lower
    FROM stores JOIN ratings USING (store_code)
    WHERE bl1_label IS NOT NULL
    WINDOW peers AS (PARTITION BY bl1_label)
)
SELECT * EXCLUDE (n_lower), sri_score - peer_median AS gap,
       n_lower / nullif(n_peers - 1, 0) AS peer_rank,
       CASE WHEN peer_rank >= 0.75 THEN 'leader' WHEN peer_rank <= 0.25 THEN 'laggard'
            ELSE 'middle' END AS standing
FROM ranked
