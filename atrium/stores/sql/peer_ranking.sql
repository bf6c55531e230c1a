-- uses: stores, financials
WITH ranked AS (
    SELECT store_code, bl2_label, cur_code, sales_r12m / gla AS sales_per_sqm,
           count(*) OVER peers AS n_peers, median(sales_r12m / gla) OVER peers AS peer_median,
           rank() OVER (peers ORDER BY sales_r12m / gla) - 1 AS n_lower
    FROM stores JOIN financials USING (store_code)
    WHERE bl2_label IS NOT NULL AND cur_code IS NOT NULL AND sales_r12m IS NOT NULL AND gla > 0
    WINDOW peers AS (PARTITION BY bl2_label, cur_code)
)
SELECT * EXCLUDE (n_lower), sales_per_sqm - peer_median AS gap,
       n_lower / nullif(n_peers - 1, 0) AS peer_rank,
       CASE WHEN peer_rank >= 0.75 THEN 'over' WHEN peer_rank <= 0.25 THEN 'under'
            ELSE 'middle' END AS standing
FROM ranked
