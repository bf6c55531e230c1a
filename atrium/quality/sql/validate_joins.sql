WITH links(child_column, parent_column) AS (
    VALUES ('dim_blocks.mall_id', 'dim_malls.id'),
           ('fact_stores.mall_id', 'dim_malls.id'),
           ('fact_malls.mall_id', 'dim_malls.id'),
           ('fact_stores.store_code', 'dim_blocks.store_code'),
           ('fact_sri_scores.store_code', 'dim_blocks.store_code'),
           ('store_financials.codstr', 'dim_blocks.store_code'),
           ('cross_visits.store_code_1', 'dim_blocks.store_code'),
           ('cross_visits.store_code_2', 'dim_blocks.store_code')
), cells(name, id) AS (
    SELECT 'dim_malls.id', id FROM (SELECT DISTINCT * FROM dim_malls)
    UNION ALL SELECT 'dim_blocks.mall_id', mall_id FROM (SELECT DISTINCT * FROM dim_blocks)
    UNION ALL SELECT 'dim_blocks.store_code', store_code FROM (SELECT DISTINCT * FROM dim_blocks)
    UNION ALL SELECT 'fact_stores.mall_id', mall_id FROM (SELECT DISTINCT * FROM fact_stores)
    UNION ALL SELECT 'fact_stores.store_code', store_code FROM (SELECT DISTINCT * FROM fact_stores)
    UNION ALL SELECT 'fact_malls.mall_id', mall_id FROM (SELECT DISTINCT * FROM fact_malls)
    UNION ALL SELECT 'fact_sri_scores.store_code', store_code
              FROM (SELECT DISTINCT * FROM fact_sri_scores)
    UNION ALL SELECT 'store_financials.codstr', codstr
              FROM (SELECT DISTINCT * FROM store_financials)
    UNION ALL SELECT 'cross_visits.store_code_1', store_code_1
              FROM (SELECT DISTINCT * FROM cross_visits)
    UNION ALL SELECT 'cross_visits.store_code_2', store_code_2
              FROM (SELECT DISTINCT * FROM cross_visits)
), children AS (
    SELECT child_column, id, count(*) AS c FROM links JOIN cells ON name = child_column GROUP BY ALL
), parents AS (
    SELECT child_column, id, count(*) AS p FROM links JOIN cells ON name = parent_column
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT child_column, parent_column,
       coalesce(sum(c), 0)::BIGINT AS child_rows,
       coalesce(sum(c) FILTER (id IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(c) FILTER (id IS NOT NULL AND p IS NULL), 0)::BIGINT AS orphan_rows,
       count(id) FILTER (p IS NULL) AS orphan_keys,
       count(id) FILTER (c IS NULL) AS unreferenced_keys,
       count(id) FILTER (p > 1) AS repeated_parent_keys
FROM links
LEFT JOIN (FROM children FULL JOIN parents USING (child_column, id)) USING (child_column)
GROUP BY ALL
