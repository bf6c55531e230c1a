SELECT mall_id, coalesce(sum(timed), 0)::BIGINT AS sample_size,
       sum(timed * average_dwell_time) / sum(timed) AS dwell_minutes
FROM (
    SELECT DISTINCT *,
           CASE WHEN average_dwell_time IS NOT NULL AND dwell_time_sample > 0
                THEN dwell_time_sample END AS timed
    FROM fact_malls
)
WHERE mall_id IS NOT NULL
GROUP BY mall_id
