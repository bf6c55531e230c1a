-- uses: calendar
WITH covered AS (
    SELECT 'mall' AS entity_type, mall_id AS entity_id, visit_date
    FROM fact_malls JOIN calendar USING (date)
    UNION SELECT 'store', store_code, visit_date FROM fact_stores JOIN calendar USING (date)
), runs AS (
    SELECT entity_type, entity_id, visit_date + 1 AS gap_start,
           lead(visit_date) OVER (PARTITION BY entity_type, entity_id ORDER BY visit_date) - 1
               AS gap_end
    FROM covered
    WHERE entity_id IS NOT NULL
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS n_days FROM runs WHERE gap_start <= gap_end
