-- uses: calendar, rolling_average
WITH homes AS (
    SELECT store_code, visit_date, min(mall_id) AS mall_id
    FROM fact_stores JOIN calendar USING (date)
    GROUP BY ALL
), figures AS (
    SELECT mall_id, visit_date, avg(people_in) AS footfall, avg(average_dwell_time) AS dwell
    FROM (SELECT DISTINCT * FROM fact_malls) JOIN calendar USING (date)
    GROUP BY ALL
)
SELECT s.store_code, s.visit_date, s.mall_id, s.people_in, s.avg_7d,
       f.footfall AS mall_people_in, (s.visit_date - f.visit_date)::INTEGER AS footfall_age_days,
       d.dwell AS mall_dwell, (s.visit_date - d.visit_date)::INTEGER AS dwell_age_days
FROM (FROM rolling_average JOIN homes USING (store_code, visit_date)) s
ASOF LEFT JOIN (FROM figures WHERE footfall IS NOT NULL) f
  ON s.mall_id = f.mall_id AND s.visit_date >= f.visit_date
ASOF LEFT JOIN (FROM figures WHERE dwell IS NOT NULL) d
  ON s.mall_id = d.mall_id AND s.visit_date >= d.visit_date
