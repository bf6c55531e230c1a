-- uses: covisit_edges
WITH trios AS (
    SELECT ab.mall_id, ab.src AS store_a, ab.dst AS store_b, bc.dst AS store_c,
           least(ab.weight, bc.weight, ac.weight) AS min_weight,
           ab.weight + bc.weight + ac.weight AS total_weight
    FROM covisit_edges ab
    JOIN covisit_edges bc ON bc.src = ab.dst
    JOIN covisit_edges ac ON ac.src = ab.src AND ac.dst = bc.dst
    WHERE ab.src < ab.dst AND bc.src < bc.dst
)
SELECT mall_id,
       (row_number() OVER (
           PARTITION BY mall_id
           ORDER BY min_weight DESC, total_weight DESC, store_a, store_b, store_c
       ))::INTEGER AS rank_no,
       * EXCLUDE (mall_id), count(*) OVER (PARTITION BY mall_id) AS n_trios
FROM trios
QUALIFY rank_no <= 10
