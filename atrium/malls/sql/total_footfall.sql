-- uses: calendar
WITH readings AS (
    SELECT *, unnest(['day', 'month']) AS grain
    FROM (SELECT DISTINCT * FROM fact_malls) JOIN calendar USING (date)
    WHERE mall_id IS NOT NULL
)
SELECT mall_id, grain, date_trunc(grain, visit_date)::DATE AS period_start,
       sum(people_in)::BIGINT AS visitors,
       count(DISTINCT visit_date) FILTER (people_in IS NOT NULL) AS n_days
FROM readings
GROUP BY ALL
