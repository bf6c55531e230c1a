WITH used AS (
    SELECT DISTINCT * FROM fact_stores WHERE store_code IS NOT NULL AND people_in IS NOT NULL
), quartiles AS (
    SELECT store_code, quantile_cont(people_in::DOUBLE, 0.25) AS q1,
           quantile_cont(people_in::DOUBLE, 0.75) AS q3
    FROM used
    GROUP BY store_code
)
SELECT date, mall_id, block_id, store_code, people_in,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN people_in < lower_fence THEN 'low' ELSE 'high' END AS side
FROM used JOIN quartiles USING (store_code)
WHERE people_in NOT BETWEEN lower_fence AND upper_fence
