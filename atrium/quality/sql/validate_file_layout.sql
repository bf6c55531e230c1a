-- uses: split_records, dictionary
WITH expected AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS names FROM dictionary GROUP BY ALL
), headers AS (
    SELECT file_name, table_name, len(fields)::INTEGER AS n_columns,
           len(fields) = len(names) AS count_ok,
           coalesce(array_to_string([n FOR n IN names IF NOT list_contains(fields, n)], '|'), '')
               AS missing_names,
           coalesce(array_to_string([f FOR f IN fields IF NOT list_contains(names, f)], '|'), '')
               AS extra_names
    FROM split_records JOIN expected USING (table_name)
    WHERE record_no = 0
), lengths AS (
    SELECT file_name, len(fields) AS n_fields FROM split_records WHERE record_no <> 0
)
SELECT headers.*, count(n_fields) AS n_records, count(*) FILTER (n_fields < n_columns) AS n_short,
       count(*) FILTER (n_fields > n_columns) AS n_long
FROM headers LEFT JOIN lengths USING (file_name)
GROUP BY ALL
