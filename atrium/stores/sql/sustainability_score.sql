-- uses: stores, ratings
SELECT store_code, mall_id, coalesce(n_scores, 0) AS n_scores, sri_score
FROM stores LEFT JOIN ratings USING (store_code)
