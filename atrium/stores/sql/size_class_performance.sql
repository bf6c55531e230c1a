-- uses: stores, financials
WITH classes AS (
    SELECT store_code, gla_category FROM dim_blocks
    WHERE gla_category IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_code ORDER BY gla DESC NULLS LAST, gla_category
    ) = 1
)
SELECT cur_code, gla_category, count(*) AS n_stores, sum(s.gla) AS gla,
       sum(sales_r12m) FILTER (s.gla IS NOT NULL)
           / nullif(sum(s.gla) FILTER (sales_r12m IS NOT NULL), 0) AS sales_per_sqm,
       sum(total_costs_r12m) FILTER (sales_r12m IS NOT NULL)
           / nullif(sum(sales_r12m) FILTER (total_costs_r12m IS NOT NULL), 0) AS ocr
FROM stores s JOIN financials USING (store_code) JOIN classes USING (store_code)
WHERE cur_code IS NOT NULL
GROUP BY cur_code, gla_category
