-- The columns of the source tables, as their views declare them.
SELECT table_name, ordinal_position::INTEGER AS column_no, column_name,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns
FROM information_schema.columns
WHERE table_name IN ('dim_malls', 'dim_blocks', 'fact_stores', 'fact_malls', 'fact_sri_scores',
                     'store_financials', 'cross_visits')
