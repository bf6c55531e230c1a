-- uses: mall_names, block_figures, avg_footfall_per_mall, avg_dwell_per_mall
WITH figures(metric, mall_id, metric_value) AS (
    SELECT 'total_gla', mall_id, total_gla FROM block_figures SEMI JOIN mall_names USING (mall_id)
    UNION ALL SELECT 'nb_retailers', mall_id, nb_retailers FROM block_figures
    UNION ALL SELECT 'nb_bl1', mall_id, nb_bl1 FROM block_figures
    UNION ALL SELECT 'nb_bl2', mall_id, nb_bl2 FROM block_figures
    UNION ALL SELECT 'nb_bl3', mall_id, nb_bl3 FROM block_figures
    UNION ALL SELECT 'avg_footfall', * FROM avg_footfall_per_mall
    UNION ALL SELECT 'avg_dwell', * FROM avg_dwell_per_mall
)
SELECT metric, mall_id, mall_name, metric_value,
       avg(metric_value) OVER (PARTITION BY metric) AS cross_mall_average
FROM figures LEFT JOIN mall_names USING (mall_id)
