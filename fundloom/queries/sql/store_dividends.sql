-- The dividends that metrics are computed from. Jobs that load first swap this relation.
SELECT * FROM dividends
