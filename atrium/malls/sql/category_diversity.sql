-- uses: category_mix
SELECT mall_id,
       sum(store_share * ln(1 / store_share)) FILTER (category_level = 'bl1_label') AS bl1_entropy,
       sum(store_share * ln(1 / store_share)) FILTER (category_level = 'bl2_label') AS bl2_entropy
FROM (SELECT DISTINCT mall_id FROM stores WHERE mall_id IS NOT NULL)
LEFT JOIN category_mix USING (mall_id)
GROUP BY mall_id
