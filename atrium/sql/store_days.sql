-- A store's daily entries: the sum of its distinct readings.
-- uses: calendar
SELECT store_code, visit_date, sum(people_in)::BIGINT AS people_in
FROM (SELECT DISTINCT * FROM fact_stores) JOIN calendar USING (date)
WHERE store_code IS NOT NULL AND people_in IS NOT NULL
GROUP BY ALL
