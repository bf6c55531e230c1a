-- uses: stores, partners
SELECT a.mall_id, src, dst, weight
FROM partners JOIN stores a ON src = a.store_code JOIN stores b ON dst = b.store_code
WHERE a.mall_id = b.mall_id
