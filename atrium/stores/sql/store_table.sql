-- uses: stores, financials, traffic, ratings
SELECT stores.*, cur_code, sales_r12m, total_costs_r12m,
       sales_r12m / nullif(gla, 0) AS sales_per_sqm,
       total_costs_r12m / nullif(sales_r12m, 0) AS ocr,
       visits, capture_rate, dwell_minutes, sri_score
FROM stores
LEFT JOIN financials USING (store_code)
LEFT JOIN traffic USING (store_code)
LEFT JOIN ratings USING (store_code)
