-- Every co-visited pair in both directions, with its greatest positive count.
SELECT src, dst, max(total_cross_visits) AS weight
FROM (
    SELECT store_code_1 AS src, store_code_2 AS dst, total_cross_visits FROM cross_visits
    UNION ALL
    SELECT store_code_2, store_code_1, total_cross_visits FROM cross_visits
)
WHERE src <> dst
GROUP BY src, dst
HAVING max(total_cross_visits) > 0
