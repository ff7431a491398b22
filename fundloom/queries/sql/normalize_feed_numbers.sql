SELECT raw_text, count(*) AS occurrences, TRY_CAST(bare AS DECIMAL(38, 6)) AS decimal_value,
       TRY_CAST(trunc(number) AS BIGINT) AS count_value, bare IS NULL AS rejected
FROM cell_readings
WHERE is_string AND CASE feed WHEN 'dividend' THEN place = 5 ELSE place IN (1, 2, 3, 4, 5, 6, 8) END
GROUP BY ALL
