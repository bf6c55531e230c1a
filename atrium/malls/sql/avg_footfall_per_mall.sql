SELECT mall_id, avg(people_in) AS avg_footfall
FROM fact_malls
WHERE mall_id IS NOT NULL
GROUP BY mall_id
