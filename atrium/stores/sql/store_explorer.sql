-- uses: store_table, store_score, covisit_edges
WITH units AS (
    SELECT store_code, min(store_name) AS store_name,
           array_to_string(list_sort(list_distinct(list(block_id))), ',') AS block_ids
    FROM dim_blocks GROUP BY store_code
), ties AS (
    SELECT src AS store_code, string_agg(dst::VARCHAR, ',' ORDER BY weight DESC, dst) AS partners,
           sum(weight)::BIGINT AS strength
    FROM covisit_edges GROUP BY src
)
SELECT store_code, store_table.mall_id, store_name, coalesce(block_ids, '') AS block_ids, gla,
       cur_code, sales_per_sqm, ocr, capture_rate, dwell_minutes, sri_score, score,
       coalesce(ties.partners, '') AS partners, coalesce(strength, 0) AS strength
FROM store_table
JOIN units USING (store_code)
LEFT JOIN store_score USING (store_code)
LEFT JOIN ties USING (store_code)
