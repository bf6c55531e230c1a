-- uses: compare_mixes
WITH goals AS (
    SELECT scenario_id, mall_id, metric,
           coalesce(CASE metric WHEN 'sales' THEN round(value_after, 2)
                                WHEN 'ocr' THEN -round(value_after, 9)
                                ELSE round(value_after, 9) END, '-inf'::DOUBLE) AS goal
    FROM compare_mixes
), duels AS (
    SELECT own.scenario_id, mall_id,
           bool_and(other.goal >= own.goal) AND bool_or(other.goal > own.goal) AS beaten
    FROM goals own JOIN goals other USING (mall_id, metric)
    GROUP BY own.scenario_id, other.scenario_id, mall_id
)
SELECT scenario_id, mall_id, count(*) FILTER (beaten) AS n_beaten_by,
       NOT bool_or(beaten) AS is_efficient
FROM duels
GROUP BY scenario_id, mall_id
