-- uses: covisit_edges
SELECT mall_id, n_stores, count(weight) AS n_edges,
       coalesce(sum(weight), 0)::BIGINT AS total_visits,
       total_visits / nullif(n_stores * (n_stores - 1) / 2, 0) AS synergy_score
FROM (SELECT mall_id, count(*) AS n_stores FROM stores WHERE mall_id IS NOT NULL GROUP BY mall_id)
LEFT JOIN (FROM covisit_edges WHERE src < dst) USING (mall_id)
GROUP BY mall_id, n_stores
