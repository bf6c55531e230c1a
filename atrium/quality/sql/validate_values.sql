-- uses: checked_fields
SELECT table_name, column_name, count(record_no) AS n_checked,
       count(record_no) - count(as_text) AS n_missing, count(*) FILTER (mistyped) AS n_mistyped,
       count(*) FILTER (column_name = 'sri_score' AND as_double NOT BETWEEN 0 AND 100)
           AS n_out_of_range
FROM dictionary LEFT JOIN checked_fields USING (table_name, column_name)
GROUP BY table_name, column_name
