SELECT feed, batch_seq, ticker, status, len(data)::INT AS elements,
       len([element FOR element IN data IF json_array_length(element) >= width])::INT AS full_rows
FROM decoded_responses
