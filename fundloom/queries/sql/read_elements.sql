-- Each element with the list of its cells' readings, counted from 1.
SELECT *
FROM feed_elements
LEFT JOIN (
    SELECT feed, batch_seq, pos,
           list(struct_pack(price_date, dividend_date, quote_date, bare, number) ORDER BY place) AS cell
    FROM cell_readings
    GROUP BY ALL
) USING (feed, batch_seq, pos)
