"""Test data builders. All tickers, names and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.schemas import DIVIDENDS, PRICES, TableSpec

FIRST_DAY = date(2024, 1, 1)
STORED_AT = datetime(2024, 6, 1, 20, 0)
NOW = datetime(2025, 3, 9, 2, 30)
LATER = datetime(2025, 3, 10, 21, 0)

_AUDIT = {"created_at": STORED_AT, "updated_at": STORED_AT}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_bars(
    ticker: str, closes: Iterable[float | None], first: int = 0, **overrides
) -> list[dict]:
    """Build one price row per close, on consecutive calendar days."""
    return [
        {
            "ticker": ticker,
            "trade_date": day(offset),
            "close": close,
            **_AUDIT,
            **overrides,
        }
        for offset, close in enumerate(closes, first)
    ]


def make_dividend(ticker: str, on: int, cash: float | None, **overrides) -> dict:
    return {
        "ticker": ticker,
        "ex_date": day(on),
        "cash_dividend": cash,
        **_AUDIT,
        **overrides,
    }


def closes_from_returns(returns: Sequence[float], start: float = 100.0) -> list[float]:
    return list(start * np.cumprod(np.append(1.0, 1 + np.asarray(returns))))


def random_closes(seed: int, days: int, spread: float = 0.01) -> list[float]:
    return closes_from_returns(np.random.default_rng(seed).normal(0, spread, days - 1))


def make_bar_cells(
    date_str: str, close: object = "10.00", volume: object = "1,000"
) -> list:
    return [date_str, volume, "10,000", "10.00", "10.50", "9.50", close, "+0.10", "7"]


def make_dividend_cells(
    date_str: str, *cash: object, name: str | None = "Fund"
) -> list:
    return ["unused", name, date_str, "", "", *cash]


def make_response(
    batch_seq: int, ticker: str, data: object, month: date = FIRST_DAY, **overrides
) -> dict:
    metadata = {
        "batch_seq": batch_seq,
        "ticker": ticker,
        "month": month,
        "ok": True,
        "fetched_at": NOW,
    }
    return {**metadata, "body": json.dumps({"stat": "OK", "data": data}), **overrides}


def to_arrow(ddl: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the given DDL schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce_value(value: object, dtype: pa.DataType) -> object:
        return (
            round(Decimal(str(value)), dtype.scale)
            if value is not None and pa.types.is_decimal(dtype)
            else value
        )

    return pa.Table.from_pylist(
        [
            {f.name: coerce_value(row.get(f.name), f.type) for f in schema}
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(to_arrow(spec.ddl, rows), spec.ddl)


def df_from_tuples(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        to_arrow(ddl, (dict(zip(column_names, row)) for row in rows)), ddl
    )


def make_market_dfs(
    spark: SparkSession, prices: Iterable[dict], dividends: Iterable[dict] = ()
) -> tuple[DataFrame, DataFrame]:
    return make_df(spark, PRICES, prices), make_df(spark, DIVIDENDS, dividends)


def write_input_file(folder: Path, spec: TableSpec, rows: Iterable[dict] = ()) -> None:
    """Append one Parquet file to an input table."""
    table_dir = folder / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(spec.ddl, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def collect_sorted(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect sorted values for one column, or tuples for several. Decimals are converted to floats."""
    rows = (
        df.toArrow()
        .sort_by([(name, "ascending") for name in by or columns])
        .to_pylist()
    )
    tuples = [
        tuple(float(row[c]) if isinstance(row[c], Decimal) else row[c] for c in columns)
        for row in rows
    ]
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def collect_columns(df: DataFrame) -> dict[str, list]:
    """Collect daily rows into one list per column, sorted by ticker and trade date."""
    return (
        df.toArrow()
        .sort_by([("ticker", "ascending"), ("trade_date", "ascending")])
        .to_pydict()
    )
