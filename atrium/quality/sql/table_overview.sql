-- uses: dictionary
WITH delivered AS (
    SELECT 'dim_malls' AS table_name, to_json(t) AS cells FROM dim_malls t
    UNION ALL SELECT 'dim_blocks', to_json(t) FROM dim_blocks t
    UNION ALL SELECT 'fact_stores', to_json(t) FROM fact_stores t
    UNION ALL SELECT 'fact_malls', to_json(t) FROM fact_malls t
    UNION ALL SELECT 'fact_sri_scores', to_json(t) FROM fact_sri_scores t
    UNION ALL SELECT 'store_financials', to_json(t) FROM store_financials t
    UNION ALL SELECT 'cross_visits', to_json(t) FROM cross_visits t
)
SELECT table_name, column_name, column_no, data_type, count(cells ->> column_name) AS n_filled,
       count(cells) AS n_rows, n_columns, count(cells) - count(DISTINCT cells) AS n_surplus_rows
FROM dictionary LEFT JOIN delivered USING (table_name)
GROUP BY ALL
