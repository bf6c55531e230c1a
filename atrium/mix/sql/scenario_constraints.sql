-- uses: scenario_mixes, mix_constraints
WITH proposed AS (FROM scenario_mixes WHERE phase = 'after'),
measured AS (
    SELECT scenario_id, m.mall_id, c.rule_type, c.threshold, coalesce(c.violated, false) AS was,
           CASE c.rule_type
               WHEN 'max_gla' THEN coalesce(sum(gla), 0)
               WHEN 'min_anchors' THEN count(*) FILTER (is_anchor)
               WHEN 'min_sri' THEN sum(gla * sri_score) FILTER (gla > 0)
                                   / sum(gla) FILTER (gla > 0 AND sri_score IS NOT NULL)
               ELSE count(*) FILTER (s.bl1_label = r.bl1_label)
           END AS figure
    FROM proposed m
    LEFT JOIN stores s USING (store_code)
    LEFT JOIN ratings USING (store_code)
    JOIN mix_constraints c ON c.mall_id = m.mall_id
    JOIN mix_rules r USING (rule_id)
    GROUP BY scenario_id, m.mall_id, rule_id, c.rule_type, c.threshold, c.violated
), judged AS (
    SELECT *, coalesce(IF(rule_type LIKE 'max%', figure > threshold, figure < threshold), false)
                  AS violated
    FROM measured
)
SELECT scenario_id, mall_id, count(violated) AS n_rules, count(*) FILTER (violated) AS n_violated,
       count(*) FILTER (violated AND NOT was) AS n_broken,
       count(*) FILTER (was AND NOT violated) AS n_mended, n_violated = 0 AS feasible
FROM (SELECT DISTINCT scenario_id, mall_id FROM proposed)
LEFT JOIN judged USING (scenario_id, mall_id)
GROUP BY scenario_id, mall_id
