-- uses: calendar, coverage_gaps
WITH gap_days AS (
    SELECT entity_id AS store_code, gap_start, gap_end, n_days,
           (SELECT min(mall_id) FROM fact_stores WHERE store_code = entity_id) AS mall_id,
           gap_start + unnest(range(n_days))::INTEGER AS visit_date
    FROM coverage_gaps
    WHERE entity_type = 'store'
), covered AS (
    SELECT DISTINCT mall_id, visit_date, true AS reported FROM fact_malls JOIN calendar USING (date)
), judged AS (
    SELECT d.*, o.gap_start AS outage,
           CASE WHEN outage IS NOT NULL THEN 'mall' WHEN reported THEN 'store' ELSE 'unknown' END
               AS kind
    FROM gap_days d
    LEFT JOIN covered USING (mall_id, visit_date)
    LEFT JOIN (FROM coverage_gaps WHERE entity_type = 'mall') o
      ON o.entity_id = d.mall_id AND d.visit_date BETWEEN o.gap_start AND o.gap_end
)
SELECT store_code, gap_start, gap_end, n_days, mall_id,
       count_if(kind = 'mall')::INTEGER AS mall_days,
       count_if(kind = 'store')::INTEGER AS store_days,
       count_if(kind = 'unknown')::INTEGER AS unknown_days,
       count(DISTINCT outage)::INTEGER AS n_outages,
       if(min(kind) = max(kind), min(kind), 'mixed') AS cause
FROM judged
GROUP BY ALL
