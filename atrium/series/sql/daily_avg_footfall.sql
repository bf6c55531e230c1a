-- uses: calendar
SELECT visit_date, avg(people_in) AS avg_people_in
FROM fact_malls JOIN calendar USING (date)
GROUP BY visit_date
ORDER BY visit_date
