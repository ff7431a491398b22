-- Both states of the dividend table as two sets of funds, so that one pass gives the metrics of each.
SELECT * REPLACE ('before ' || ticker AS ticker) FROM dividends
UNION ALL
SELECT * REPLACE ('after ' || ticker AS ticker) FROM reloaded_dividends
