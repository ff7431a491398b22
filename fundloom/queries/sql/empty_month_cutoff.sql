-- let months_in_load = FROM requested_months
SELECT ticker, min(month) FILTER (valid_rows > 0) AS first_month, stop_month,
       sum(CASE WHEN month > stop_month THEN 0 ELSE valid_rows END)::BIGINT AS rows_kept,
       sum(CASE WHEN month > stop_month THEN valid_rows ELSE 0 END)::BIGINT AS rows_cut
FROM requested_months LEFT JOIN stop_months USING (ticker)
GROUP BY ticker, stop_month
