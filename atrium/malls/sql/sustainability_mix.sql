-- uses: stores, ratings
SELECT mall_id, count(sri_score) FILTER (gla > 0) AS n_rated,
       coalesce(sum(gla) FILTER (gla > 0 AND sri_score IS NOT NULL), 0) AS rated_gla,
       sum(gla * sri_score) FILTER (gla > 0) / nullif(rated_gla, 0) AS sustainability_mix
FROM stores LEFT JOIN ratings USING (store_code)
WHERE mall_id IS NOT NULL
GROUP BY mall_id
