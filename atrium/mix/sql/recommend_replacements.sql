-- uses: store_score, degree_centrality
WITH strengths AS (
    SELECT store_code, strength, median(strength::DOUBLE) OVER (PARTITION BY mall_id) AS mall_median
    FROM degree_centrality
)
SELECT mall_id,
       (row_number() OVER (PARTITION BY mall_id ORDER BY round(score, 9), store_code))::INTEGER
           AS rank_no,
       store_code, score, strength, mall_median
FROM stores JOIN store_score USING (store_code, mall_id) JOIN strengths USING (store_code)
WHERE NOT is_anchor AND score IS NOT NULL AND strength < mall_median
QUALIFY rank_no <= 5
