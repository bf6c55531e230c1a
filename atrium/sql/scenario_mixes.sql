-- The stores of every scenario's mall 'before' and 'after' its changes; one null row each, so that
-- an empty mix still has a group.
-- uses: stores
WITH scenarios AS (
    SELECT DISTINCT scenario_id, mall_id FROM mix_changes
    WHERE scenario_id IS NOT NULL AND mall_id IS NOT NULL
), present AS (
    SELECT scenario_id, mall_id, store_code FROM scenarios JOIN stores USING (mall_id)
), changes AS (
    SELECT * FROM mix_changes JOIN scenarios USING (scenario_id, mall_id)
    WHERE store_code IN (SELECT store_code FROM stores)
)
SELECT 'before' AS phase, * FROM present
UNION ALL
SELECT 'after', * FROM (
    (FROM present
     EXCEPT SELECT scenario_id, mall_id, store_code FROM changes WHERE change_type = 'remove')
    UNION SELECT scenario_id, mall_id, store_code FROM changes WHERE change_type = 'add'
)
UNION ALL
SELECT unnest(['before', 'after']), scenario_id, mall_id, NULL FROM scenarios
