-- uses: store_table, recommend_replacements
WITH measures AS (
    SELECT store_code, mall_id, bl2_label, measure, round(figure, 9) AS value,
           CASE WHEN measure = 'sales_per_sqm' THEN cur_code ELSE '' END AS currency,
           list_position(['sales_per_sqm', 'capture_rate', 'dwell_minutes', 'inverse_ocr', 'sri_score'],
                         measure) AS number
    FROM (SELECT *, sales_r12m / nullif(total_costs_r12m, 0) AS inverse_ocr FROM store_table)
    UNPIVOT (figure FOR measure IN (sales_per_sqm, capture_rate, dwell_minutes, inverse_ocr, sri_score))
    WHERE mall_id IS NOT NULL
), ranked AS (
    SELECT *, bl2_label IS NOT NULL AND currency IS NOT NULL AS has_peers,
           percent_rank() OVER (PARTITION BY mall_id, measure, currency ORDER BY value) AS mall_rank,
           percent_rank() OVER (PARTITION BY bl2_label, measure, currency ORDER BY value) AS peer_rank,
           count(*) OVER (PARTITION BY bl2_label, measure, currency) AS n_peers,
           median(value) OVER (PARTITION BY bl2_label, measure, currency) AS middle
    FROM measures
)
SELECT store_code, measure, ranked.mall_id, value, mall_rank,
       row_number() OVER (PARTITION BY store_code ORDER BY mall_rank, number) = 1 AS is_weakest,
       CASE WHEN has_peers THEN middle END AS peer_median,
       CASE WHEN NOT has_peers THEN NULL WHEN n_peers = 1 THEN 'middle'
            WHEN peer_rank >= 0.75 THEN 'over' WHEN peer_rank <= 0.25 THEN 'under'
            ELSE 'middle' END AS standing,
       rank_no AS replace_rank
FROM ranked LEFT JOIN recommend_replacements USING (store_code)
