-- One row per data record and header position, with the field as text and as numbers.
-- uses: split_records
WITH cells AS (
    SELECT r.table_name, r.file_name, r.record_no, r.fields,
           len(r.fields) AS n_fields, len(h.fields) AS header_fields,
           unnest(range(1, len(h.fields) + 1)) AS column_no
    FROM split_records r JOIN split_records h USING (file_name)
    WHERE r.record_no <> 0 AND h.record_no = 0
)
SELECT * EXCLUDE (fields),
       CASE WHEN fields[column_no] NOT IN (
           '', 'NA', 'NaN', 'N/A', 'NULL', 'None', 'n/a', 'nan', 'null', '<NA>', '#N/A',
           '#N/A N/A', '#NA', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN fields[column_no] END AS as_text,
       CASE WHEN regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(as_text AS DOUBLE))
            THEN try_cast(as_text AS DOUBLE) + 0 END AS as_double,
       CASE WHEN as_double IS NOT NULL AND try_cast(as_text AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(as_text AS DECIMAL(38, 18)) AS BIGINT) END AS as_bigint
FROM cells
