-- uses: scenario_mixes, store_table, mall_currencies
WITH members AS (
    SELECT m.*, s.* EXCLUDE (store_code, mall_id), cur_code = mall_currency AS local,
           count(bl1_label) OVER (PARTITION BY scenario_id, m.mall_id, phase) AS n_labelled,
           count(bl1_label) OVER (PARTITION BY scenario_id, m.mall_id, phase, bl1_label) AS n_alike
    FROM scenario_mixes m
    LEFT JOIN mall_currencies USING (mall_id)
    LEFT JOIN store_table s USING (store_code)
), figures AS (
    SELECT scenario_id, mall_id, phase,
           sum(sales_r12m) FILTER (local) AS sales,
           sum(total_costs_r12m) FILTER (local AND sales_r12m IS NOT NULL)
               / nullif(sum(sales_r12m) FILTER (local AND total_costs_r12m IS NOT NULL), 0) AS ocr,
           sum(m.visits)::DOUBLE AS visits,
           sum(m.visits * dwell_minutes) FILTER (m.visits > 0)
               / sum(m.visits) FILTER (m.visits > 0 AND dwell_minutes IS NOT NULL) AS dwell,
           sum(gla * sri_score) FILTER (gla > 0)
               / sum(gla) FILTER (gla > 0 AND sri_score IS NOT NULL) AS sri,
           avg(ln(n_labelled / nullif(n_alike, 0))) AS diversity
    FROM members m
    GROUP BY scenario_id, mall_id, phase
)
SELECT scenario_id, mall_id, metric, max(figure) FILTER (phase = 'before') AS value_before,
       max(figure) FILTER (phase = 'after') AS value_after
FROM figures
UNPIVOT INCLUDE NULLS (figure FOR metric IN (sales, ocr, visits, dwell, sri, diversity))
GROUP BY ALL
