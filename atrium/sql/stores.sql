-- One row per store: area summed over its distinct blocks, other attributes at their smallest.
SELECT store_code, min(mall_id) AS mall_id, min(retailer_code) AS retailer_code,
       min(bl1_label) AS bl1_label, min(bl2_label) AS bl2_label, min(bl3_label) AS bl3_label,
       sum(gla) AS gla, coalesce(sum(gla) >= 1500, false) AS is_anchor
FROM (SELECT DISTINCT * FROM dim_blocks)
WHERE store_code IS NOT NULL
GROUP BY store_code
