-- Area and variety of each mall's blocks as delivered.
SELECT mall_id, coalesce(sum(gla), 0) AS total_gla, count(DISTINCT retailer_code) AS nb_retailers,
       count(DISTINCT bl1_label) AS nb_bl1, count(DISTINCT bl2_label) AS nb_bl2,
       count(DISTINCT bl3_label) AS nb_bl3
FROM dim_blocks
WHERE mall_id IS NOT NULL
GROUP BY mall_id
