-- uses: mall_days
SELECT mall_id, period_type, period_no::INTEGER AS period_no, count(*) AS n_days,
       avg(people_in) AS avg_people_in, avg(people_in) / nullif(min(overall), 0) AS seasonal_index
FROM (
    SELECT *, isodow(visit_date) AS weekday, month(visit_date) AS month,
           avg(people_in) OVER (PARTITION BY mall_id) AS overall
    FROM mall_days
) UNPIVOT (period_no FOR period_type IN (weekday, month))
GROUP BY mall_id, period_type, period_no
