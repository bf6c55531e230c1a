SELECT reading, mall_id, count(*) AS n_rows, coalesce(sum(gla), 0) AS total_gla
FROM (
    SELECT unnest(['first', 'restored']) AS reading, * FROM (SELECT DISTINCT * FROM dim_blocks)
    UNION ALL
    SELECT unnest(['second', 'kept']), * FROM (SELECT DISTINCT * FROM dim_blocks_v2)
)
WHERE mall_id IS NOT NULL
GROUP BY ALL
