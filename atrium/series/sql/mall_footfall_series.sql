-- uses: calendar, mall_names
SELECT mall_id, coalesce(mall_name, 'Mall ' || mall_id) AS mall_label, visit_date, people_in,
       mall_id = min(mall_id) OVER () AS is_default
FROM fact_malls JOIN calendar USING (date) LEFT JOIN mall_names USING (mall_id)
WHERE mall_id IS NOT NULL
ORDER BY mall_id, visit_date
