"""Fact sheet metrics: per-fund summaries of price and dividend history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    product,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    year,
)

from fundloom.functions import finance
from fundloom.functions.finance import (
    CALENDAR_DAYS_PER_YEAR,
    fund_date_window,
    expanding_window,
    full_history_window,
)
from fundloom.operators.dividends import payments, asof_join_bars
from fundloom.operators.splits import scale_dividends
from fundloom.schemas import BAR_KEY, DIVIDEND_KEY
from fundloom.session import checkpoint

HORIZON_MONTHS = (1, 3, 6, 12, 36)

_DAYS_PER_BLOCK = 64
_BISECTION_ITERATIONS = 64


def trailing_returns(
    returns_df: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute trailing returns for each horizon, as of each fund's last trading day.

    The base date is the fund's latest trading day at least that many months earlier.
    """
    snapshot = struct("trade_date", "total_return", "tri_total_return")

    def build_horizon_base(months: int) -> Column:
        eligible_date = when(
            col("trade_date") <= add_months("last_date", -months), col("trade_date")
        )
        return struct(
            lit(months).alias("horizon_months"),
            max_by(snapshot, eligible_date).alias("base"),
        )

    def compute_period_return(name: str) -> Column:
        return finance.return_between(col(f"base.{name}"), col(f"last.{name}"))

    return (
        returns_df.withColumn(
            "last_date", F.max("trade_date").over(full_history_window())
        )
        .groupBy("ticker")
        .agg(
            max_by(snapshot, "trade_date").alias("last"),
            array(*map(build_horizon_base, horizons)).alias("bases"),
        )
        .select("ticker", "last", inline("bases"))
        .filter(col("base").isNotNull())
        .select(
            "ticker",
            "horizon_months",
            col("base.trade_date").alias("base_date"),
            col("last.trade_date").alias("last_date"),
            compute_period_return("total_return").alias("price_return"),
            compute_period_return("tri_total_return").alias("tri_return"),
        )
    )


def compute_calendar_year_returns(
    returns_df: DataFrame, dividends_df: DataFrame
) -> DataFrame:
    """Compute compounded returns, dividend totals and year-over-year dividend growth per fund and year."""
    join_keys = ["ticker", "calendar_year"]
    annual_returns_df = returns_df.groupBy(
        "ticker", year("trade_date").alias("calendar_year")
    ).agg(
        count("*").alias("trading_days"),
        (product(finance.growth_factor(col("daily_return"))) - 1).alias("price_return"),
        (product(finance.growth_factor(col("daily_return_tri"))) - 1).alias(
            "tri_return"
        ),
    )
    # Each payment counts toward its ex-date year and toward the next year's growth baseline.
    is_ex_date_year = col("calendar_year") == year("ex_date")
    annual_dividends_df = (
        payments(dividends_df)
        .withColumn(
            "calendar_year", explode(array(year("ex_date"), year("ex_date") + 1))
        )
        .groupBy(*join_keys)
        .agg(
            count_if(is_ex_date_year).alias("payments"),
            F.sum(when(is_ex_date_year, col("cash_dividend"))).alias("cash_paid"),
            F.sum(when(~is_ex_date_year, col("cash_dividend"))).alias("cash_before"),
        )
    )
    return (
        annual_returns_df.join(annual_dividends_df, join_keys, "left")
        .fillna(0, ["payments", "cash_paid"])
        .withColumn(
            "cash_growth", finance.relative_change(col("cash_paid"), col("cash_before"))
        )
        .drop("cash_before")
    )


def drawdown_episodes(drawdowns_df: DataFrame) -> DataFrame:
    """Return each contiguous drawdown period with its trough and its recovery date, if any."""
    in_drawdown = coalesce(col("drawdown") < 0, lit(False))
    with_peaks_df = drawdowns_df.withColumns(
        {
            "peak_date": F.max(when(~in_drawdown, col("trade_date"))).over(
                expanding_window()
            ),
            "next_date": lead("trade_date").over(fund_date_window()),
        }
    )
    return (
        with_peaks_df.filter(in_drawdown)
        .groupBy("ticker", "peak_date")
        .agg(
            F.min(struct("drawdown", "trade_date"))["trade_date"].alias("trough_date"),
            max_by("next_date", "trade_date").alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            count("*").alias("days_under"),
        )
    )


def compute_dividend_recovery(
    adjusted_df: DataFrame, dividends_df: DataFrame
) -> DataFrame:
    """For each payment, find the first day the price recovers to its last close before the ex-date.

    The search has no time limit, but avoids joining each payment to every later day. Days are
    bucketed into blocks, and each block's maximum close identifies the first later block that
    reaches the target. Only that block and the payment's own block are searched.
    """
    bars_df = checkpoint(adjusted_df.select(*BAR_KEY, "day_no", "adjusted_close"))
    bars_df = bars_df.withColumn("block", floor(col("day_no") / _DAYS_PER_BLOCK))
    targets_df = (
        asof_join_bars(
            payments(dividends_df).select(*DIVIDEND_KEY, "cash_dividend"), bars_df
        )
        .dropna(subset=["before", "onward"])
        .select(
            *DIVIDEND_KEY,
            "cash_dividend",
            col("before.adjusted_close").alias("target"),
            col("onward.day_no").alias("first_day"),
            col("onward.block").alias("first_block"),
        )
    )
    block_highs_df = bars_df.groupBy("ticker", "block").agg(
        F.max("adjusted_close").alias("high")
    )
    is_candidate_block = (col("block") > col("first_block")) & (
        col("high") >= col("target")
    )
    candidate_blocks_df = (
        targets_df.join(block_highs_df, "ticker")
        .groupBy(*targets_df.columns)
        .agg(F.min(when(is_candidate_block, col("block"))).alias("later_block"))
        .withColumn("block", explode(array("first_block", "later_block")))
    )
    is_recovered = (col("day_no") >= col("first_day")) & (
        col("adjusted_close") >= col("target")
    )
    return (
        candidate_blocks_df.join(bars_df, ["ticker", "block"])
        .groupBy(*DIVIDEND_KEY, "cash_dividend", "target")
        .agg(
            F.min(when(is_recovered, col("trade_date"))).alias("recovery_date"),
            F.min(when(is_recovered, col("day_no") - col("first_day") + 1)).alias(
                "trading_days"
            ),
        )
    )


def compute_buy_and_hold_irr(
    adjusted_df: DataFrame, dividends_df: DataFrame
) -> DataFrame:
    """Compute each fund's annualized buy-and-hold internal rate of return, without reinvesting dividends.

    Only funds with at least a year of history and positive first and last prices are included.
    Dividends are split-adjusted and dated on the later of their payable date and ex-date. A fund
    has at most one payment per day, so its cash flows fit in one array.
    """
    is_last = lead("trade_date").over(fund_date_window()).isNull()
    boundary_bars_df = checkpoint(
        adjusted_df.withColumn("is_last", is_last)
        .filter("day_no = 1 OR is_last OR is_split")
        .select(*BAR_KEY, "adjusted_close", "is_split", "factor")
    )
    holdings_df = (
        boundary_bars_df.groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            min_by("adjusted_close", "trade_date").alias("paid"),
            max_by("adjusted_close", "trade_date").alias("proceeds"),
        )
        .filter(
            (datediff("last_date", "first_date") >= CALENDAR_DAYS_PER_YEAR)
            & (least("paid", "proceeds") > 0)
        )
    )

    def build_cash_flow(amount_col: str, flow_date: Column) -> Column:
        years = datediff(flow_date, "first_date") / CALENDAR_DAYS_PER_YEAR
        return struct(col(amount_col).alias("amount"), years.alias("years"))

    scaled_df = scale_dividends(
        payments(dividends_df).select(*DIVIDEND_KEY, "payable_date", "cash_dividend"),
        boundary_bars_df,
    )
    in_holding_period = (col("ex_date") > col("first_date")) & (
        col("ex_date") <= col("last_date")
    )
    dividend_flows = collect_list(
        when(
            in_holding_period,
            build_cash_flow("cash_dividend", greatest("ex_date", "payable_date")),
        )
    )
    return (
        holdings_df.join(scaled_df, "ticker", "left")
        .groupBy(*holdings_df.columns)
        .agg(
            array_append(
                sort_array(dividend_flows),
                build_cash_flow("proceeds", col("last_date")),
            ).alias("receipts")
        )
        .select(
            "ticker",
            "first_date",
            "last_date",
            (size("receipts") - 1).cast("bigint").alias("payments"),
            _solve_irr(col("paid"), col("receipts")).alias("irr"),
        )
    )


def _solve_irr(purchase_price: Column, cash_flows: Column) -> Column:
    """Solve for the IRR by bisection on the continuously compounded rate.

    This relies on the present value of the cash flows decreasing as the rate increases.
    """

    def present_value(rate: Column) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow["amount"] * exp(-rate * flow["years"]),
        )

    # Every cash flow occurs at least one day after the purchase, which bounds the rate in both directions.
    rate_bound = (
        F.abs(log(present_value(lit(0.0)) / purchase_price)) * CALENDAR_DAYS_PER_YEAR
    )
    iterations = sequence(lit(1), lit(_BISECTION_ITERATIONS))

    def bisect_step(state: Column, _: Column) -> Column:
        step_size = state["stride"] / 2
        rate = (
            state["rate"]
            + signum(present_value(state["rate"]) - purchase_price) * step_size
        )
        return struct(rate.alias("rate"), step_size.alias("stride"))

    initial_state = struct(lit(0.0).alias("rate"), rate_bound.alias("stride"))
    return expm1(aggregate(iterations, initial_state, bisect_step)["rate"])
