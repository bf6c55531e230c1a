-- uses: traffic
SELECT store_code, coalesce(visitors, 0) AS visitors, dwell_minutes FROM traffic
