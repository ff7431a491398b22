SELECT * FROM prices WHERE close IS NOT NULL
