SELECT mall_id, coalesce(sum(gla) FILTER (store_code IS NOT NULL), 0) AS leased_gla,
       coalesce(sum(gla), 0) AS total_gla, leased_gla / nullif(total_gla, 0) AS occupancy_rate
FROM (SELECT DISTINCT * FROM dim_blocks)
WHERE mall_id IS NOT NULL
GROUP BY mall_id
