SELECT * FROM next_mart
