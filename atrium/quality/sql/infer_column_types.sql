-- uses: raw_fields
WITH headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS column_no,
           unnest(fields) AS header_name
    FROM split_records WHERE record_no = 0
), filled AS (
    SELECT * FROM raw_fields WHERE n_fields <= header_fields AND as_text IS NOT NULL
)
SELECT file_name, headers.column_no, header_name,
       CASE WHEN count(as_text) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(as_text, ' *[+-]?\d+ *') AND as_bigint IS NOT NULL)
                 THEN 'bigint'
            WHEN count(as_double) = count(as_text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(as_text) AS n_filled
FROM headers LEFT JOIN filled USING (file_name, column_no)
GROUP BY ALL
