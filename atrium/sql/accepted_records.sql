-- The data records in which every field fits, as lists of canonical values.
-- uses: checked_fields
SELECT table_name, list(canonical ORDER BY column_no) AS v
FROM checked_fields
GROUP BY table_name, file_name, record_no
HAVING NOT bool_or(mistyped)
