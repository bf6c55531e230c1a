-- uses: mall_days
WITH points AS (
    SELECT *, visit_date - DATE '2024-01-01' AS x, isodow(visit_date) AS weekday,
           visit_date > max(visit_date) OVER (PARTITION BY mall_id) - 28 AS held_out
    FROM mall_days
), lines AS (
    SELECT mall_id, regr_slope(people_in, x) AS slope, regr_intercept(people_in, x) AS intercept,
           count(*) AS n_train
    FROM points
    WHERE NOT held_out
    GROUP BY mall_id
    HAVING count(*) >= 14
), residuals AS (
    SELECT *, people_in - intercept - slope * x AS residual FROM points JOIN lines USING (mall_id)
), errors AS (
    SELECT *, residual - coalesce(
        avg(residual) FILTER (NOT held_out) OVER (PARTITION BY mall_id, weekday), 0
    ) AS miss
    FROM residuals
)
SELECT mall_id, n_train, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(DISTINCT people_in) > 1
            THEN 1 - avg(miss * miss) / var_pop(people_in) END AS r2
FROM errors
WHERE held_out
GROUP BY mall_id, n_train
