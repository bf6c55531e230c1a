SELECT store_code, count(DISTINCT block_id) AS n_blocks
FROM fact_stores
WHERE store_code IS NOT NULL
GROUP BY store_code
ORDER BY n_blocks DESC
