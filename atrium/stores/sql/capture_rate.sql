-- uses: traffic
SELECT store_code, total_people_in, total_window_flow, capture_rate FROM traffic
