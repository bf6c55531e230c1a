-- uses: mall_names
SELECT * FROM mall_names WHERE mall_name IS NOT NULL
