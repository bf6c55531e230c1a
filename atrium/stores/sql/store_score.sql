-- uses: store_table
WITH measures AS (
    SELECT store_code, mall_id, measure, round(figure, 9) AS figure,
           CASE WHEN measure = 'sales_per_sqm' THEN cur_code END AS currency
    FROM (SELECT *, sales_r12m / nullif(total_costs_r12m, 0) AS health FROM store_table)
    UNPIVOT (figure FOR measure IN (sales_per_sqm, capture_rate, dwell_minutes, health, sri_score))
), ranks AS (
    SELECT store_code,
           percent_rank() OVER (PARTITION BY mall_id, measure, currency ORDER BY figure) AS place
    FROM measures
)
SELECT store_code, mall_id, count(place)::INTEGER AS n_measures, avg(place) AS score
FROM stores LEFT JOIN ranks USING (store_code)
WHERE mall_id IS NOT NULL
GROUP BY ALL
