SELECT *, CASE WHEN json_type(element) = 'ARRAY' THEN json_extract_string(element, '$[*]') END AS cells
FROM (
    SELECT feed, width, batch_seq, ticker, month, len(data) - 1 AS last_pos,
           (generate_subscripts(data, 1) - 1)::INT AS pos, unnest(data) AS element
    FROM decoded_responses
)
