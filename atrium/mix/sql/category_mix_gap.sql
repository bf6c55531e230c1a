-- uses: stores, financials
WITH tenants AS (
    FROM stores LEFT JOIN financials USING (store_code)
    WHERE mall_id IS NOT NULL AND bl1_label IS NOT NULL AND gla > 0
), densities AS (
    SELECT mall_id, cur_code,
           sum(sales_r12m) / sum(gla) FILTER (sales_r12m IS NOT NULL) AS density
    FROM tenants
    WHERE cur_code IS NOT NULL
    GROUP BY mall_id, cur_code
    QUALIFY row_number() OVER (PARTITION BY mall_id ORDER BY count(*) DESC, cur_code) = 1
), malls AS (
    SELECT mall_id, cur_code,
           row_number() OVER (PARTITION BY cur_code ORDER BY density DESC, mall_id)
               <= ceil(count(*) OVER (PARTITION BY cur_code) / 4) AS leads
    FROM densities
    WHERE density IS NOT NULL
), shares AS (
    SELECT mall_id, l.bl1_label, malls.cur_code, leads,
           coalesce(sum(gla) FILTER (t.bl1_label = l.bl1_label), 0) / sum(gla) AS gla_share
    FROM malls JOIN tenants t USING (mall_id), (SELECT DISTINCT bl1_label FROM tenants) l
    GROUP BY mall_id, l.bl1_label, malls.cur_code, leads
), targets AS (
    SELECT * EXCLUDE (leads),
           avg(gla_share) FILTER (leads) OVER (PARTITION BY cur_code, bl1_label) AS target_share
    FROM shares
)
SELECT *, target_share - gla_share AS gap FROM targets WHERE gla_share > 0 OR target_share > 0
