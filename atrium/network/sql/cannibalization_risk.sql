-- uses: covisit_edges
WITH arcs AS (
    SELECT a.store_code, a.mall_id, weight,
           a.bl3_label = b.bl3_label AND a.retailer_code <> b.retailer_code AS rival
    FROM covisit_edges JOIN stores a ON src = a.store_code JOIN stores b ON dst = b.store_code
)
SELECT store_code, mall_id, count(*) FILTER (rival) AS n_rivals,
       coalesce(sum(weight) FILTER (rival), 0)::BIGINT AS rival_visits,
       sum(weight)::BIGINT AS total_visits, rival_visits / total_visits AS risk
FROM arcs
GROUP BY store_code, mall_id
