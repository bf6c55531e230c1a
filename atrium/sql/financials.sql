-- The one financial statement that counts for each store.
SELECT codstr AS store_code, cur_code, sales_r12m, total_costs_r12m
FROM store_financials
WHERE codstr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY codstr
    ORDER BY sales_r12m DESC NULLS LAST, total_costs_r12m DESC NULLS LAST, cur_code DESC NULLS LAST
) = 1
