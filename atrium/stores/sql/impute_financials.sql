-- uses: mall_currencies
WITH reported AS (
    SELECT store_code, bl1_label, coalesce(cur_code, mall_currency) AS cur_code,
           sales_r12m AS sales, total_costs_r12m AS costs
    FROM stores LEFT JOIN financials USING (store_code) LEFT JOIN mall_currencies USING (mall_id)
), peers AS (
    SELECT bl1_label, cur_code, median(sales) AS peer_sales, median(costs) AS peer_costs
    FROM reported
    GROUP BY ALL
)
SELECT store_code, bl1_label, cur_code, coalesce(sales, peer_sales) AS sales_r12m,
       coalesce(costs, peer_costs) AS total_costs_r12m,
       sales IS NULL AND peer_sales IS NOT NULL AS sales_imputed,
       costs IS NULL AND peer_costs IS NOT NULL AS costs_imputed
FROM reported LEFT JOIN peers USING (bl1_label, cur_code)
