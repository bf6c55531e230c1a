SELECT *, count(*) AS n_copies
FROM (
    SELECT *, 'added' AS change_type FROM (FROM dim_blocks_v2 EXCEPT ALL FROM dim_blocks)
    UNION ALL
    SELECT *, 'removed' FROM (FROM dim_blocks EXCEPT ALL FROM dim_blocks_v2)
)
GROUP BY ALL
