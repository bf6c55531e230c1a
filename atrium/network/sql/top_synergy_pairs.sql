-- uses: degree_centrality
WITH strengths AS (
    SELECT store_code, strength, sum(strength) OVER (PARTITION BY mall_id) AS total
    FROM degree_centrality
), pairs AS (
    SELECT mall_id, src AS store_a, dst AS store_b, weight,
           weight * a.total / (a.strength::HUGEINT * b.strength) AS lift
    FROM covisit_edges JOIN strengths a ON src = a.store_code JOIN strengths b ON dst = b.store_code
    WHERE src < dst
)
SELECT mall_id,
       (row_number() OVER (
           PARTITION BY mall_id ORDER BY round(lift, 9) DESC, store_a, store_b
       ))::INTEGER AS rank_no,
       store_a, store_b, weight, lift
FROM pairs
QUALIFY rank_no <= 10
