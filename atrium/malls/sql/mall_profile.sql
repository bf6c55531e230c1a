-- uses: mall_names, block_figures, avg_footfall_per_mall, avg_dwell_per_mall
SELECT mall_id, mall_name, total_gla, avg_footfall, avg_dwell, nb_retailers, nb_bl1, nb_bl2, nb_bl3
FROM mall_names
LEFT JOIN block_figures USING (mall_id)
LEFT JOIN avg_footfall_per_mall USING (mall_id)
LEFT JOIN avg_dwell_per_mall USING (mall_id)
