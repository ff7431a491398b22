SELECT ticker, trade_date, TRY_CAST(adjusted_close AS DECIMAL(16, 6))::DOUBLE AS adjusted_close,
       TRY_CAST(COLUMNS('return|vol_252|sharpe|drawdown|mdd') AS DECIMAL(16, 8))::DOUBLE,
       TRY_CAST(dividend_12m AS DECIMAL(16, 6))::DOUBLE AS dividend_12m,
       TRY_CAST(dividend_yield_12m AS DECIMAL(16, 8))::DOUBLE AS dividend_yield_12m
FROM fund_metrics
