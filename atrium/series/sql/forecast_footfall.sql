-- uses: mall_days
WITH points AS (SELECT *, visit_date - DATE '2024-01-01' AS x FROM mall_days),
lines AS (
    SELECT mall_id, regr_slope(people_in, x) AS slope, regr_intercept(people_in, x) AS intercept,
           max(visit_date) AS last_date
    FROM points
    GROUP BY mall_id
    HAVING count(*) >= 14
), weekdays AS (
    SELECT mall_id, isodow(visit_date) AS weekday,
           avg(people_in - intercept - slope * x) AS residual
    FROM points JOIN lines USING (mall_id)
    GROUP BY ALL
), future AS (
    SELECT *, last_date + days_ahead AS forecast_date, isodow(forecast_date) AS weekday
    FROM (SELECT *, unnest(range(1, 29))::INTEGER AS days_ahead FROM lines)
)
SELECT mall_id, forecast_date, days_ahead,
       intercept + slope * (forecast_date - DATE '2024-01-01') + coalesce(residual, 0) AS forecast
FROM future LEFT JOIN weekdays USING (mall_id, weekday)
