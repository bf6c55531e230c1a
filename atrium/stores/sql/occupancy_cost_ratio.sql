-- uses: financials
SELECT *, total_costs_r12m / nullif(sales_r12m, 0) AS ocr FROM financials
