-- uses: store_table, covisit_edges
WITH effects AS (
    SELECT mall_id, store_code AS removed_store, store_code AS affected, 'removed' AS role,
           store_code AS source, -1::DOUBLE AS factor
    FROM store_table WHERE mall_id IS NOT NULL
    UNION ALL
    SELECT e.mall_id, src, dst,
           CASE WHEN a.bl2_label = b.bl2_label THEN 'substitute' ELSE 'complement' END,
           CASE WHEN a.bl2_label = b.bl2_label THEN src ELSE dst END,
           CASE WHEN a.bl2_label = b.bl2_label THEN weight / sum(weight) OVER (PARTITION BY src)
                WHEN b.visits > 0 THEN greatest(-weight / b.visits, -1) END
    FROM covisit_edges e JOIN store_table a ON src = a.store_code JOIN store_table b ON dst = b.store_code
)
SELECT effects.mall_id, removed_store, affected AS store_code, role,
       factor * visits AS visits_change, cur_code, factor * sales_r12m AS sales_change
FROM effects JOIN store_table ON source = store_table.store_code
