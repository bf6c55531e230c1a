SELECT DISTINCT * FROM fact_stores
