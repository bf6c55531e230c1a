-- uses: stores
WITH flags AS (
    SELECT mall_id, gla IS NOT NULL AS area,
           store_code IN (SELECT store_code FROM fact_stores WHERE people_in IS NOT NULL)
               AS counted,
           store_code IN (SELECT codstr FROM store_financials WHERE sales_r12m IS NOT NULL) AS sold,
           store_code IN (SELECT store_code FROM fact_sri_scores WHERE sri_score BETWEEN 0 AND 100)
               AS rated,
           store_code IN (SELECT unnest([store_code_1, store_code_2]) FROM cross_visits
                          WHERE total_cross_visits > 0) AS linked
    FROM stores
    WHERE mall_id IS NOT NULL
)
SELECT mall_id, count(*) AS n_stores, count(*) FILTER (area) AS with_gla,
       count(*) FILTER (counted) AS with_traffic, count(*) FILTER (sold) AS with_sales,
       count(*) FILTER (rated) AS with_sri, count(*) FILTER (linked) AS with_cross_visits,
       count(*) FILTER (area AND counted AND sold AND rated AND linked) AS with_all
FROM flags
GROUP BY mall_id
