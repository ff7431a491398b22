WITH landed AS (
    SELECT 'price' AS feed, 9 AS width, * FROM price_landing
    UNION ALL BY NAME SELECT 'quote' AS feed, 9 AS width, * FROM quote_landing
    UNION ALL BY NAME SELECT 'dividend' AS feed, 6 AS width, * FROM dividend_landing
), parsed AS (
    SELECT *, CASE WHEN ok AND json_valid(body) THEN body::JSON END AS document FROM landed
)
SELECT feed, width, batch_seq, upper(ticker) AS ticker, month, fetched_at,
       CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') ELSE [] END AS data,
       CASE WHEN NOT ok THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
            WHEN len(data) = 0 THEN 'empty'
            ELSE 'data' END AS status
FROM parsed
