SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-02-13', INTERVAL 1 MONTH))::DATE AS month
