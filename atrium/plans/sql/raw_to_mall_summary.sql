-- uses: ingest_dim_blocks
WITH blocks AS (
    SELECT mall_id, coalesce(sum(gla), 0) AS total_gla,
           count(DISTINCT retailer_code) AS nb_retailers
    FROM ingest_dim_blocks
    GROUP BY ALL
), readings AS (
    SELECT v[2]::BIGINT AS mall_id, avg(v[3]::BIGINT) AS avg_footfall,
           avg(v[4]::DOUBLE) AS avg_dwell
    FROM (SELECT DISTINCT v FROM accepted_records WHERE table_name = 'fact_malls')
    GROUP BY ALL
)
SELECT * FROM blocks FULL JOIN readings USING (mall_id) WHERE mall_id IS NOT NULL
