SELECT DISTINCT * FROM cross_visits
