-- uses: covisit_edges
SELECT a.store_code, a.mall_id, a.gla, count(*) FILTER (NOT b.is_anchor) AS n_satellites,
       coalesce(sum(weight) FILTER (NOT b.is_anchor), 0)::BIGINT AS satellite_visits,
       coalesce(sum(weight), 0)::BIGINT AS total_visits,
       satellite_visits / nullif(total_visits, 0) AS spillover_share
FROM stores a LEFT JOIN covisit_edges ON src = a.store_code LEFT JOIN stores b ON dst = b.store_code
WHERE a.is_anchor AND a.mall_id IS NOT NULL
GROUP BY a.store_code, a.mall_id, a.gla
