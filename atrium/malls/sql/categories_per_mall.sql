SELECT mall_id, count(DISTINCT bl1_label) AS nb_categories
FROM dim_blocks
WHERE mall_id IS NOT NULL
GROUP BY mall_id
