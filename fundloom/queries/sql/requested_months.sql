SELECT ticker, month, count(*) AS responses, bool_or(status IN ('empty', 'data')) AS answered,
       coalesce(sum(bars), 0)::BIGINT AS valid_rows
FROM decoded_responses
LEFT JOIN (SELECT batch_seq, count(*) AS bars FROM clean_prices GROUP BY ALL) USING (batch_seq)
WHERE feed = 'price'
GROUP BY ALL
