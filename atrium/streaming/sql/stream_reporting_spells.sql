-- uses: calendar
WITH days AS (
    SELECT block_id, visit_date, people_in,
           visit_date - dense_rank() OVER (PARTITION BY block_id ORDER BY visit_date)::INT AS spell
    FROM (SELECT DISTINCT * FROM fact_stores) JOIN calendar USING (date)
    WHERE block_id IS NOT NULL
)
SELECT block_id, min(visit_date) AS spell_start, max(visit_date) AS spell_end,
       count(DISTINCT visit_date)::INTEGER AS n_days, count(*) AS n_rows,
       sum(people_in)::BIGINT AS visits
FROM days
GROUP BY block_id, spell
