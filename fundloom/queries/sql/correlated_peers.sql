SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INT AS place,
       peer, correlation
FROM fund_correlations
QUALIFY place <= 5
