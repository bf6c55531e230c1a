-- uses: calendar, mall_days
SELECT mall_id, store_code, visit_date, store_people_in, people_in AS mall_people_in,
       if(people_in > 0, store_people_in / people_in, NULL) AS footfall_share
FROM (
    SELECT mall_id, store_code, visit_date, sum(people_in)::BIGINT AS store_people_in
    FROM (SELECT DISTINCT * FROM fact_stores) JOIN calendar USING (date)
    WHERE mall_id IS NOT NULL AND store_code IS NOT NULL AND people_in IS NOT NULL
    GROUP BY ALL
) LEFT JOIN mall_days USING (mall_id, visit_date)
