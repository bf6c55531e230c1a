-- uses: covisit_edges, traffic
WITH satellites AS (
    SELECT a.mall_id, capture_rate,
           coalesce(sum(weight) FILTER (b.is_anchor), 0) / sum(weight) AS exposure
    FROM stores a
    JOIN traffic USING (store_code)
    JOIN covisit_edges ON src = a.store_code
    JOIN stores b ON dst = b.store_code
    WHERE NOT a.is_anchor AND capture_rate IS NOT NULL
    GROUP BY a.store_code, a.mall_id, capture_rate
), sides AS (
    SELECT *, exposure > median(exposure) OVER (PARTITION BY mall_id) AS exposed FROM satellites
)
SELECT mall_id, count(*) FILTER (exposed) AS n_exposed, count(*) FILTER (NOT exposed) AS n_other,
       avg(capture_rate) FILTER (exposed) AS exposed_capture,
       avg(capture_rate) FILTER (NOT exposed) AS other_capture,
       exposed_capture - other_capture AS halo
FROM sides
GROUP BY mall_id
