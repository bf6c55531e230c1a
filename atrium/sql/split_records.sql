-- Headers and data records, decoded from Latin-1 and split into unquoted fields.
SELECT table_name, file_name, record_no,
       [CASE WHEN f LIKE '"%",' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
        FOR f IN regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,]*),')] AS fields
FROM (
    SELECT *, coalesce(array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(record_bytes), '..')], ''
    ), '') AS line
    FROM raw_csv_records
    WHERE record_no = 0 OR octet_length(record_bytes) > 0
)
