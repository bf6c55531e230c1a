-- uses: partners
SELECT src AS store_code, count(*) AS n_partners, sum(weight)::BIGINT AS total_visits,
       avg(weight) AS cross_visit_index
FROM partners
GROUP BY src
