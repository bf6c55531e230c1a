-- uses: accepted_records
SELECT v[1]::BIGINT AS mall_id, v[2]::BIGINT AS block_id, v[3] AS block_type,
       v[4]::BIGINT AS store_code, v[5] AS store_name, v[6]::BIGINT AS retailer_code,
       v[7] AS bl1_label, v[8] AS bl2_label, v[9] AS bl3_label, v[10]::DOUBLE AS gla,
       v[11] AS gla_category
FROM (SELECT DISTINCT v FROM accepted_records WHERE table_name = 'dim_blocks')
