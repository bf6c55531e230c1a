-- uses: category_affinity, ratings
WITH labels AS (
    SELECT retailer_code, bl2_label FROM stores
    WHERE retailer_code IS NOT NULL AND bl2_label IS NOT NULL
    GROUP BY retailer_code, bl2_label
    QUALIFY row_number() OVER (PARTITION BY retailer_code ORDER BY count(*) DESC, bl2_label) = 1
), factors AS (
    SELECT retailer_code, coalesce(avg(sri_score) / 100, 0.5) AS sri_factor
    FROM stores LEFT JOIN ratings USING (store_code)
    GROUP BY retailer_code
), fits AS (
    SELECT mall_id, l.bl2_label, sum(gla * coalesce(lift, 0)) / sum(gla) AS affinity
    FROM stores t
    JOIN (SELECT DISTINCT bl2_label FROM labels) l ON true
    LEFT JOIN category_affinity
           ON category_level = 'bl2_label' AND category_a = t.bl2_label AND category_b = l.bl2_label
    WHERE mall_id IS NOT NULL AND t.bl2_label IS NOT NULL AND gla > 0
    GROUP BY ALL
)
SELECT mall_id,
       (row_number() OVER (
           PARTITION BY mall_id ORDER BY round(affinity * sri_factor, 9) DESC, retailer_code
       ))::INTEGER AS rank_no,
       retailer_code, bl2_label, affinity, sri_factor, affinity * sri_factor AS score
FROM fits
JOIN labels USING (bl2_label)
JOIN factors USING (retailer_code)
ANTI JOIN stores USING (mall_id, retailer_code)
QUALIFY rank_no <= 5
