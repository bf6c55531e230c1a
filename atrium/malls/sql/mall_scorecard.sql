-- uses: mall_names, mall_currencies, total_footfall, mall_dwell_time, sales_density
-- uses: occupancy_rate, category_diversity, anchor_satellite_ratio, synergy_score
-- uses: sustainability_mix
SELECT mall_id, mall_name, visitors, dwell_minutes, cur_code, d.sales_density, o.occupancy_rate,
       bl1_entropy, count_ratio, y.synergy_score, m.sustainability_mix
FROM mall_names
LEFT JOIN (
    SELECT mall_id, sum(visitors)::BIGINT AS visitors
    FROM total_footfall WHERE grain = 'month' GROUP BY mall_id
) USING (mall_id)
LEFT JOIN mall_dwell_time USING (mall_id)
LEFT JOIN (
    FROM sales_density JOIN mall_currencies USING (mall_id) WHERE cur_code = mall_currency
) d USING (mall_id)
LEFT JOIN occupancy_rate o USING (mall_id)
LEFT JOIN category_diversity USING (mall_id)
LEFT JOIN anchor_satellite_ratio USING (mall_id)
LEFT JOIN synergy_score y USING (mall_id)
LEFT JOIN sustainability_mix m USING (mall_id)
