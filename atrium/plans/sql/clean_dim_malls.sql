-- CSV has one spelling for null and for empty text.
SELECT id, nullif(country, '') AS country, nullif(mall_name, '') AS mall_name,
       nullif(opening_hour, '') AS opening_hour, nullif(closing_hour, '') AS closing_hour
FROM (SELECT DISTINCT * FROM dim_malls)
