-- uses: covisit_edges
SELECT store_code, s.mall_id, count(weight) AS degree, coalesce(sum(weight), 0)::BIGINT AS strength,
       count(weight) / nullif(count(*) OVER (PARTITION BY s.mall_id) - 1, 0) AS centrality
FROM stores s LEFT JOIN covisit_edges ON store_code = src
WHERE s.mall_id IS NOT NULL
GROUP BY store_code, s.mall_id
