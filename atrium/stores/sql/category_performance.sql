-- uses: stores, financials
SELECT cur_code,
       (3 - grouping(bl1_label) - grouping(bl2_label) - grouping(bl3_label))::INTEGER AS depth,
       bl1_label, bl2_label, bl3_label, count(*) AS n_stores, sum(s.gla) AS gla,
       sum(sales_r12m) FILTER (s.gla IS NOT NULL)
           / nullif(sum(s.gla) FILTER (sales_r12m IS NOT NULL), 0) AS sales_per_sqm,
       sum(total_costs_r12m) FILTER (sales_r12m IS NOT NULL)
           / nullif(sum(sales_r12m) FILTER (total_costs_r12m IS NOT NULL), 0) AS ocr
FROM stores s JOIN financials USING (store_code)
WHERE cur_code IS NOT NULL
GROUP BY cur_code, ROLLUP (bl1_label, bl2_label, bl3_label)
