-- uses: store_table, store_days, mall_currencies
WITH counted AS (
    SELECT store_code, coalesce(cur_code, mall_currency) AS currency, gla, sales_r12m,
           sales_per_sqm, ln(if(gla > 0, gla, NULL)) AS a,
           ln(if(daily_visits > 0, daily_visits, NULL)) AS b, dwell_minutes AS c
    FROM store_table
    LEFT JOIN mall_currencies USING (mall_id)
    JOIN (SELECT store_code, avg(people_in) AS daily_visits FROM store_days GROUP BY ALL)
        USING (store_code)
    WHERE a + b + c IS NOT NULL AND currency IS NOT NULL
), scaled AS MATERIALIZED (
    SELECT *, [coalesce((a - avg(a) OVER ()) / nullif(stddev_pop(a) OVER (), 0), 0),
               coalesce((b - avg(b) OVER ()) / nullif(stddev_pop(b) OVER (), 0), 0),
               coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0)] AS place
    FROM counted
), peers AS (
    SELECT s.*, p.store_code AS peer_code, p.sales_per_sqm AS peer_density,
           list_distance(s.place, p.place) AS distance,
           row_number() OVER (PARTITION BY s.store_code ORDER BY round(distance, 9), p.store_code)
               AS rank_no
    FROM scaled s JOIN scaled p ON p.currency = s.currency AND p.store_code <> s.store_code
    WHERE p.sales_r12m IS NOT NULL
    QUALIFY rank_no <= 5
)
SELECT store_code, rank_no::INTEGER AS rank_no, peer_code, distance, currency AS cur_code,
       gla * median(peer_density) OVER (PARTITION BY store_code) AS benchmark_sales,
       sales_r12m - benchmark_sales AS sales_gap
FROM peers
