SELECT mall_id, avg(average_dwell_time) AS avg_dwell
FROM fact_malls
WHERE mall_id IS NOT NULL
GROUP BY mall_id
