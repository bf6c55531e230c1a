-- uses: calendar
SELECT visit_date, count(people_in) AS n_readings, sum(people_in)::BIGINT AS total_people_in,
       avg(people_in) AS avg_people_in
FROM fact_malls JOIN calendar USING (date)
GROUP BY visit_date
