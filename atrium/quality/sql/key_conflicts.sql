-- uses: calendar
WITH keyed(table_name, parts) AS (
    SELECT 'dim_malls', [id] FROM (SELECT DISTINCT * FROM dim_malls)
    UNION ALL SELECT 'dim_blocks', [block_id] FROM (SELECT DISTINCT * FROM dim_blocks)
    UNION ALL SELECT 'fact_stores', [visit_date - DATE '1970-01-01', block_id, store_code]
              FROM (SELECT DISTINCT * FROM fact_stores) LEFT JOIN calendar USING (date)
    UNION ALL SELECT 'fact_malls', [visit_date - DATE '1970-01-01', mall_id]
              FROM (SELECT DISTINCT * FROM fact_malls) LEFT JOIN calendar USING (date)
    UNION ALL SELECT 'fact_sri_scores', [store_code] FROM (SELECT DISTINCT * FROM fact_sri_scores)
    UNION ALL SELECT 'store_financials', [codstr] FROM (SELECT DISTINCT * FROM store_financials)
    UNION ALL SELECT 'cross_visits', list_sort([store_code_1, store_code_2])
              FROM (SELECT DISTINCT * FROM cross_visits)
), sizes AS (
    SELECT table_name, list_count(parts) = len(parts) AS complete, count(*) AS n
    FROM keyed
    GROUP BY table_name, parts
), listed AS (
    SELECT unnest(['dim_malls', 'dim_blocks', 'fact_stores', 'fact_malls', 'fact_sri_scores',
                   'store_financials', 'cross_visits']) AS table_name
)
SELECT table_name,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS keyless_rows,
       count(*) FILTER (complete) AS n_keys,
       count(*) FILTER (complete AND n > 1) AS conflicting_keys,
       coalesce(sum(n) FILTER (complete AND n > 1), 0)::BIGINT AS conflicting_rows
FROM listed LEFT JOIN sizes USING (table_name)
GROUP BY table_name
