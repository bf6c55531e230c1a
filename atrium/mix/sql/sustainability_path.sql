-- uses: store_table
WITH rated AS (
    SELECT mall_id, store_code, bl1_label, gla, sri_score,
           median(sri_score) OVER (PARTITION BY bl1_label) AS target_sri,
           sum(gla * sri_score) OVER (PARTITION BY mall_id) AS mass,
           sum(gla) OVER (PARTITION BY mall_id) AS area
    FROM store_table WHERE mall_id IS NOT NULL AND sri_score IS NOT NULL AND gla > 0
), steps AS (
    SELECT *, (row_number() OVER path)::INTEGER AS step_no,
           (mass + sum(gla * (target_sri - sri_score)) OVER path) / area AS mall_sri
    FROM rated
    WHERE bl1_label IS NOT NULL AND round(gla * (target_sri - sri_score), 6) > 0
    WINDOW path AS (PARTITION BY mall_id
                    ORDER BY round(gla * (target_sri - sri_score), 6) DESC, store_code)
), goals AS (
    SELECT mall_id, max(threshold) AS mall_goal FROM mix_rules WHERE rule_type = 'min_sri' GROUP BY ALL
)
SELECT mall_id, step_no, store_code, sri_score, target_sri, mall_sri, mall_goal,
       round(mall_sri, 9) >= mall_goal AS goal_met
FROM steps LEFT JOIN goals USING (mall_id)
