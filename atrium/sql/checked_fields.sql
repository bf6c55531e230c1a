-- The fields of records that line up with their table's columns, each in a canonical spelling.
-- uses: raw_fields, dictionary
SELECT *,
       CASE data_type WHEN 'bigint' THEN as_bigint::VARCHAR
                      WHEN 'double' THEN as_double::VARCHAR
                      ELSE as_text END AS canonical,
       as_text IS NOT NULL AND canonical IS NULL AS mistyped
FROM raw_fields JOIN dictionary USING (table_name, column_no)
WHERE header_fields = n_columns AND n_fields <= n_columns
