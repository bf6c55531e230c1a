SELECT mall_id, count(DISTINCT retailer_code) AS nb_retailers
FROM dim_blocks
WHERE mall_id IS NOT NULL
GROUP BY mall_id
