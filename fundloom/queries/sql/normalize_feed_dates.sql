SELECT raw_text, count(*) AS occurrences, price_date, dividend_date, quote_date
FROM cell_readings
WHERE is_string AND CASE feed WHEN 'dividend' THEN place BETWEEN 2 AND 4 ELSE place = 0 END
GROUP BY ALL
