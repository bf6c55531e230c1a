-- uses: accepted_records
WITH written AS (SELECT DISTINCT * FROM accepted_records),
counts AS (
    SELECT table_name, column_name, count(v) AS rows_written, count(v[column_no]) AS n_filled,
           count(DISTINCT v[column_no]) AS n_distinct
    FROM dictionary LEFT JOIN written USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(n_read, 0) AS rows_read,
       coalesce(n_read, 0) - coalesce(n_accepted, 0) AS rows_rejected,
       rows_written, n_filled, n_distinct
FROM counts
LEFT JOIN (
    SELECT table_name, count(*) AS n_read FROM split_records WHERE record_no <> 0 GROUP BY ALL
) USING (table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS n_accepted FROM accepted_records GROUP BY ALL
) USING (table_name)
