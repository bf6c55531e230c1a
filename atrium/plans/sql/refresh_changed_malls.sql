-- uses: snapshot_diff
WITH sizes AS (
    SELECT mall_id, count(*) FILTER (side = 'old') AS rows_before,
           count(*) FILTER (side = 'new') AS rows_after, bool_or(side = 'diff') AS differs
    FROM (
        SELECT 'old' AS side, mall_id FROM (SELECT DISTINCT * FROM dim_blocks)
        UNION ALL SELECT 'new', mall_id FROM (SELECT DISTINCT * FROM dim_blocks_v2)
        UNION ALL SELECT 'diff', mall_id FROM snapshot_diff
    )
    GROUP BY mall_id
)
SELECT mall_id,
       CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after = 0 THEN 'removed'
            WHEN differs THEN 'changed' ELSE 'unchanged' END AS status,
       rows_before, rows_after
FROM sizes
