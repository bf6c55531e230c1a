WITH measures AS (
    SELECT 'fact_stores' AS table_name, * FROM (
        SELECT list(COLUMNS(* EXCLUDE (date, mall_id, block_id, store_code, retailer_id))::DOUBLE)
        FROM fact_stores
    ) UNPIVOT INCLUDE NULLS (xs FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_malls', * FROM (
        SELECT list(COLUMNS(* EXCLUDE (date, mall_id))::DOUBLE) FROM fact_malls
    ) UNPIVOT INCLUDE NULLS (xs FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_blocks', 'gla', list(gla) FROM dim_blocks
    UNION ALL SELECT 'fact_sri_scores', 'sri_score', list(sri_score) FROM fact_sri_scores
    UNION ALL SELECT 'cross_visits', 'total_cross_visits', list(total_cross_visits::DOUBLE)
              FROM cross_visits
)
SELECT table_name, column_name, coalesce(len(xs), 0) AS n_rows,
       1 - list_count(xs) / len(xs) AS null_rate,
       list_min(xs) AS min_value, list_max(xs) AS max_value, list_avg(xs) AS mean_value,
       list_stddev_samp(xs) AS std_dev,
       list_aggregate(xs, 'quantile_cont', 0.25) AS q1,
       list_aggregate(xs, 'quantile_cont', 0.5) AS median_value,
       list_aggregate(xs, 'quantile_cont', 0.75) AS q3
FROM measures
