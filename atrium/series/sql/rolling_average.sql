-- uses: store_days
SELECT d.store_code, d.visit_date, d.people_in, count(*) AS n_days, avg(w.people_in) AS avg_7d
FROM store_days d
JOIN store_days w
  ON w.store_code = d.store_code AND w.visit_date BETWEEN d.visit_date - 6 AND d.visit_date
GROUP BY ALL
