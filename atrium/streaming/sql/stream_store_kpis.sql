-- uses: traffic
SELECT store_code, n_rows, visits, capture_rate, dwell_minutes FROM traffic
