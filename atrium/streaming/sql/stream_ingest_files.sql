-- uses: accepted_records
SELECT v[1] AS date, v[2]::BIGINT AS mall_id, v[3]::BIGINT AS block_id, v[4]::BIGINT AS store_code,
       v[5]::BIGINT AS retailer_id, v[6]::BIGINT AS people_in, v[7]::BIGINT AS people_window_flow,
       v[8]::DOUBLE AS store_average_dwell_time, v[9]::DOUBLE AS store_median_dwell_time,
       v[10]::DOUBLE AS shopping_average_dwell_time, v[11]::DOUBLE AS average_visited_stores
FROM (SELECT DISTINCT v FROM accepted_records WHERE table_name = 'fact_stores')
