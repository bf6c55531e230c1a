-- uses: calendar
WITH incoming AS (
    SELECT DISTINCT * FROM fact_stores_updates JOIN calendar USING (date)
    WHERE block_id IS NOT NULL AND store_code IS NOT NULL
), target AS (
    SELECT DISTINCT * FROM fact_stores LEFT JOIN calendar USING (date)
)
SELECT * EXCLUDE (visit_date)
FROM (
    FROM target ANTI JOIN incoming USING (visit_date, block_id, store_code)
    UNION ALL FROM incoming
)
