"""Live metrics view, computed from current prices and dividends independently of the metrics table.

The catalog stores views only as SQL text, so this reimplements :func:`fundloom.operators.metrics.fund_metrics`
in SQL, and a test checks that the two match. It also needs only one shuffle, and ticker filters push down below it.

Spark recomputes a sliding window frame for every row. To avoid that, rolling one-year risk metrics merge block prefix
and suffix aggregates (see :mod:`fundloom.operators.rolling`), and trailing 12-month dividends use a running balance.
"""

from __future__ import annotations

from fundloom.functions.finance import CALENDAR_DAYS_PER_YEAR, TRADING_DAYS_PER_YEAR
from fundloom.operators.splits import SPLIT_BAND
from fundloom.schemas import DIVIDENDS, PRICES
from fundloom.sources.lake import Layer

METRICS_VIEW = "fund_metrics"

_FUND_METRICS_SQL = """
WITH timeline AS (
    SELECT ticker, trade_date, double(close) AS close, NULL AS paid, NULL AS expired, false AS goes_ex
    FROM {prices} WHERE close IS NOT NULL
    UNION ALL
    SELECT ticker, if(goes_ex, ex_date, ex_date + {calendar_days} + 1), NULL,
           if(goes_ex, cash_dividend, NULL), if(goes_ex, NULL, cash_dividend), goes_ex
    FROM {dividends} LATERAL VIEW explode(array(true, false)) AS goes_ex
), compared AS (
    SELECT *, max(goes_ex) OVER ({today}) AS is_div, lag(close) IGNORE NULLS OVER ({by_day}) AS previous_close
    FROM timeline
), tested AS (
    SELECT *, try_divide(close, previous_close) AS ratio,
           NOT is_div AND abs(ratio - 1) >= {threshold}D AND ratio BETWEEN {band[0]}D AND {band[1]}D AS is_split
    FROM compared
), scaled AS (
    SELECT *, reduce(steps, 1D, (so_far, step) -> so_far * step) AS factor
    FROM (SELECT *, collect_list(if(is_split, previous_close / close, NULL)) OVER ({by_day}) AS steps FROM tested)
), adjusted AS (
    SELECT ticker, trade_date, round(close * factor, 6) AS price, coalesce(sum({cash}) OVER ({today}), 0) AS cash,
           double({trailing_cash}) AS dividend_12m
    FROM scaled
), daily AS (
    SELECT *, row_number() OVER ({by_day}) AS day_no,
           if(lag(price) OVER ({by_day}) IS NULL, 0D, try_divide(price, lag(price) OVER ({by_day})) - 1) AS move,
           if(lag(price) OVER ({by_day}) IS NULL, 0D, try_divide(price + cash, lag(price) OVER ({by_day})) - 1) AS gain,
           try_divide(price, max(price) OVER ({by_day})) - 1 AS drawdown
    FROM adjusted WHERE price IS NOT NULL
), compounded AS (
    SELECT *, expm1(sum(log1p(gain)) OVER ({by_day})) AS tri_total_return,
           expm1(sum(log1p(move)) OVER ({by_day})) AS total_return,
           min(drawdown) OVER ({by_day} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS mdd,
           (day_no - 1) DIV {trading_days} AS block
    FROM daily
), tails AS (
    SELECT *, {block_tail} AS block_tail FROM compounded
), heads AS (
    SELECT *, {block_head} AS head FROM tails
), framed AS (
    SELECT *, if(day_no % {trading_days} = 0, NULL,
                 lag(block_tail, {trading_days} - 1) OVER (PARTITION BY ticker ORDER BY block, day_no)) AS tail
    FROM heads
), weighed AS (
    SELECT *, try_divide(head.count, head.count + tail.count) AS share, head.avg - tail.avg AS gap FROM framed
), rolled AS (
    SELECT *, coalesce(tail.avg + gap * share, head.avg, tail.avg) AS mean,
           if(least(head.min, tail.min) = greatest(head.max, tail.max), 0D, sqrt(coalesce(
               share * head.var_pop + (1 - share) * (tail.var_pop + share * gap * gap), head.var_pop, tail.var_pop
           ))) AS deviation
    FROM weighed
)
SELECT ticker, trade_date, price AS adjusted_close, move AS daily_return, gain AS daily_return_tri,
       tri_total_return, total_return,
       if(day_no >= {trading_days}, deviation * sqrt({trading_days}), NULL) AS vol_252,
       if(day_no >= {trading_days}, try_divide(mean, deviation) * sqrt({trading_days}), NULL) AS sharpe_252d,
       drawdown, mdd, dividend_12m, try_divide(dividend_12m, price) AS dividend_yield_12m
FROM rolled
"""


def build_metrics_query(store: Layer, threshold: float, scale_dividends: bool) -> str:
    """Build the view's SQL and register the store tables it reads in the catalog."""
    store.create()
    fund_date_window = "PARTITION BY ticker ORDER BY trade_date"
    same_day_window = f"{fund_date_window} RANGE CURRENT ROW"
    if scale_dividends:
        # Scaled amounts are doubles, so re-sum each frame: a large payment leaves rounding error in a running balance.
        cash = "double(paid) * factor"
        trailing_cash = f"sum({cash}) OVER ({fund_date_window} RANGE {CALENDAR_DAYS_PER_YEAR} PRECEDING)"
    else:
        cash = "paid"
        running_balance = f"sum(coalesce(paid, -expired)) OVER ({fund_date_window})"
        has_recent_dividend = f"count(paid) OVER ({fund_date_window}) > count(expired) OVER ({fund_date_window})"
        trailing_cash = f"if(trade_date IS NULL, sum(paid) OVER ({same_day_window}), if({has_recent_dividend}, {running_balance}, NULL))"
    return _FUND_METRICS_SQL.format(
        prices=store.table(PRICES).register(),
        dividends=store.table(DIVIDENDS).register(),
        threshold=float(threshold),
        band=SPLIT_BAND,
        cash=cash,
        trailing_cash=trailing_cash,
        calendar_days=CALENDAR_DAYS_PER_YEAR,
        trading_days=TRADING_DAYS_PER_YEAR,
        by_day=fund_date_window,
        today=same_day_window,
        block_head=_running_moments_sql("day_no"),
        block_tail=_running_moments_sql("day_no DESC"),
    )


def _running_moments_sql(order_by: str) -> str:
    window = f"PARTITION BY ticker, block ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    fields = (
        f"{name}(move) OVER ({window}) AS {name}"
        for name in ("count", "avg", "var_pop", "min", "max")
    )
    return f"struct({', '.join(fields)})"
