-- One row per listed mall.
SELECT id AS mall_id, max(mall_name) AS mall_name FROM dim_malls WHERE id IS NOT NULL GROUP BY id
