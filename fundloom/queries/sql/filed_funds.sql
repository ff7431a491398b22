SELECT ticker, category FROM funds WHERE category IS NOT NULL
