-- uses: table_overview
SELECT DISTINCT table_name, n_rows, n_columns FROM table_overview
