-- The currency that most of a mall's stores report in.
-- uses: stores, financials
SELECT mall_id, cur_code AS mall_currency
FROM stores JOIN financials USING (store_code)
WHERE mall_id IS NOT NULL AND cur_code IS NOT NULL
GROUP BY mall_id, cur_code
QUALIFY row_number() OVER (PARTITION BY mall_id ORDER BY count(*) DESC, cur_code) = 1
