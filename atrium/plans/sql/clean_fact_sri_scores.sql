SELECT DISTINCT * FROM fact_sri_scores
