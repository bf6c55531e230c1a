SELECT DISTINCT * FROM fact_malls
