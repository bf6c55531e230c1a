-- Each store's distinct scores on the rating scale.
SELECT store_code, count(*) AS n_scores, avg(sri_score) AS sri_score
FROM (SELECT DISTINCT * FROM fact_sri_scores WHERE sri_score BETWEEN 0 AND 100)
GROUP BY store_code
