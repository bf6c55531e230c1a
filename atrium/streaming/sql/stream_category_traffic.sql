-- uses: calendar, stores
SELECT f.mall_id, bl1_label, date_trunc('week', visit_date)::DATE AS week_start,
       count(*) AS n_rows, sum(people_in)::BIGINT AS visits
FROM (SELECT DISTINCT * FROM fact_stores) f
JOIN calendar USING (date)
LEFT JOIN stores USING (store_code)
WHERE f.mall_id IS NOT NULL
GROUP BY ALL
