-- uses: table_overview
SELECT table_name, column_name, column_no, data_type, n_filled FROM table_overview
