-- uses: stores, occupancy_cost_ratio
SELECT bl1_label, count(*) AS n_stores, min(ocr) AS min_value, quantile_cont(ocr, 0.25) AS q1,
       median(ocr) AS median_value, quantile_cont(ocr, 0.75) AS q3, max(ocr) AS max_value,
       avg(ocr) AS mean_value
FROM stores JOIN occupancy_cost_ratio USING (store_code)
WHERE bl1_label IS NOT NULL AND sales_r12m > 0 AND ocr IS NOT NULL
GROUP BY bl1_label
