-- uses: stores, ratings
SELECT mall_id, count(*) AS n_stores, min(sri_score) AS min_value,
       quantile_cont(sri_score, 0.25) AS q1, median(sri_score) AS median_value,
       quantile_cont(sri_score, 0.75) AS q3, max(sri_score) AS max_value,
       avg(sri_score) AS mean_value
FROM stores JOIN ratings USING (store_code)
WHERE mall_id IS NOT NULL
GROUP BY mall_id
