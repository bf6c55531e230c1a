-- uses: mall_footfall_series
SELECT DISTINCT mall_id, mall_label, is_default FROM mall_footfall_series ORDER BY mall_id
