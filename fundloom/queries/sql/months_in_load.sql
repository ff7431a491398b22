SELECT * FROM requested_months WHERE month BETWEEN DATE '2020-01-01' AND DATE '2026-02-13'
