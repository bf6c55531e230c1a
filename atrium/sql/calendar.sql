-- Every valid date text of the traffic tables, with the day it names.
SELECT date, try_strptime(date, '%d/%m/%Y')::DATE AS visit_date
FROM (
    SELECT date FROM fact_stores
    UNION SELECT date FROM fact_malls
    UNION SELECT date FROM fact_stores_updates
)
WHERE regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') AND date NOT LIKE '%/0000'
  AND visit_date IS NOT NULL
