-- uses: stores, ratings
WITH measured AS (
    SELECT rule_id, mall_id, rule_type, threshold,
           CASE rule_type
               WHEN 'max_gla' THEN coalesce(sum(gla), 0)
               WHEN 'min_anchors' THEN count(*) FILTER (is_anchor)
               WHEN 'min_sri' THEN sum(gla * sri_score) FILTER (gla > 0)
                                   / sum(gla) FILTER (gla > 0 AND sri_score IS NOT NULL)
               ELSE count(*) FILTER (s.bl1_label = r.bl1_label)
           END AS actual
    FROM mix_rules r LEFT JOIN stores s USING (mall_id) LEFT JOIN ratings USING (store_code)
    WHERE mall_id IS NOT NULL AND threshold IS NOT NULL
      AND rule_type IN ('max_gla', 'min_anchors', 'min_sri', 'min_stores', 'max_stores')
    GROUP BY rule_id, mall_id, rule_type, threshold
)
SELECT *, IF(rule_type LIKE 'max%', actual > threshold, actual < threshold) AS violated
FROM measured
