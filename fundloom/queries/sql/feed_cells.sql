SELECT feed, batch_seq, pos, generate_subscripts(cells, 1) - 1 AS place, unnest(cells) AS raw_text,
       unnest(json_type(element, '$[*]')) = 'VARCHAR' AS is_string
FROM feed_elements
WHERE cells IS NOT NULL
