-- uses: stores
WITH categories AS (
    SELECT mall_id, category_level, category, count(*) AS n_stores, sum(gla) AS gla
    FROM stores UNPIVOT (category FOR category_level IN (bl1_label, bl2_label))
    WHERE mall_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_stores / sum(n_stores) OVER whole AS store_share,
       gla / nullif(sum(gla) OVER whole, 0) AS gla_share
FROM categories
WINDOW whole AS (PARTITION BY mall_id, category_level)
