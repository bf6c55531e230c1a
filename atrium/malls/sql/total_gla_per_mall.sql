SELECT dim_malls.*, total_gla
FROM dim_malls
LEFT JOIN (
    SELECT mall_id, coalesce(sum(gla), 0) AS total_gla FROM dim_blocks GROUP BY mall_id
) ON id = mall_id
