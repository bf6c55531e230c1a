-- uses: stores, financials
WITH areas AS (
    SELECT mall_id, sum(gla) AS total_gla FROM (SELECT DISTINCT * FROM dim_blocks) GROUP BY mall_id
)
SELECT mall_id, cur_code, sum(sales_r12m) AS total_sales, total_gla,
       sum(sales_r12m) / nullif(total_gla, 0) AS sales_density
FROM stores JOIN financials USING (store_code) JOIN areas USING (mall_id)
WHERE cur_code IS NOT NULL
GROUP BY mall_id, cur_code, total_gla
