-- uses: store_days, stores
WITH days AS (
    SELECT *, avg(people_in) OVER (PARTITION BY store_code) AS baseline FROM store_days
), members AS (
    SELECT days.*, unnest(['store', 'bl1_label', 'bl2_label', 'bl3_label']) AS group_level,
           unnest([store_code::VARCHAR, bl1_label, bl2_label, bl3_label]) AS member
    FROM days LEFT JOIN stores USING (store_code)
), periods AS (
    SELECT *, unnest(['weekday', 'month']) AS period_type,
           unnest([isodow(visit_date), month(visit_date)])::INTEGER AS period_no
    FROM members WHERE member IS NOT NULL
)
SELECT group_level, member, period_type, period_no, count(*) AS n_store_days,
       avg(people_in) AS avg_people_in,
       sum(people_in) FILTER (baseline > 0) / sum(baseline) FILTER (baseline > 0) AS seasonal_index
FROM periods GROUP BY ALL
