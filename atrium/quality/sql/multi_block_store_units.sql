-- uses: blocks_per_store
SELECT * FROM dim_blocks
WHERE store_code IN (SELECT store_code FROM blocks_per_store WHERE n_blocks >= 2)
