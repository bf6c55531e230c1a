-- CSV has one spelling for null and for empty text.
SELECT * REPLACE (
    nullif(block_type, '') AS block_type, nullif(store_name, '') AS store_name,
    nullif(bl1_label, '') AS bl1_label, nullif(bl2_label, '') AS bl2_label,
    nullif(bl3_label, '') AS bl3_label, nullif(gla_category, '') AS gla_category
)
FROM (SELECT DISTINCT * FROM dim_blocks)
