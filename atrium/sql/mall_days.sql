-- A mall's daily entries: the mean of its distinct readings.
-- uses: calendar
SELECT mall_id, visit_date, avg(people_in) AS people_in
FROM (SELECT DISTINCT * FROM fact_malls) JOIN calendar USING (date)
WHERE mall_id IS NOT NULL AND people_in IS NOT NULL
GROUP BY ALL
