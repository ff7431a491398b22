SELECT * FROM feed_cells LEFT JOIN date_readings USING (raw_text) LEFT JOIN number_readings USING (raw_text)
