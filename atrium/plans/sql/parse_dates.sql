-- uses: calendar
SELECT table_name, date AS date_text, visit_date IS NOT NULL AS is_valid,
       visit_date AS parsed_date, count(*) AS n_rows
FROM (
    SELECT 'fact_stores' AS table_name, date FROM fact_stores
    UNION ALL SELECT 'fact_malls', date FROM fact_malls
) LEFT JOIN calendar USING (date)
WHERE date IS NOT NULL
GROUP BY ALL
