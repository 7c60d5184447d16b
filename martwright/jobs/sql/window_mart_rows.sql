SELECT * FROM next_mart_rows
