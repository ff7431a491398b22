"""Tests for table storage, catalog views and external data sources."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, when

from fundloom.operators.keyed import with_audit_timestamps
from fundloom.plans.upserts import upsert_into
from fundloom.plans.warehouse import export_price_series
from fundloom.schemas import BAR_KEY, DIVIDENDS, FUNDS, PRICES, TableSpec
from fundloom.session import get_shared_dir
from fundloom.sources.external import JdbcSource, TsvSource, extract_table
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Lake
from fundloom.sources.layouts import PartitionLayout
from tests.builders import (
    NOW,
    make_bars,
    day,
    make_dividend,
    make_df,
    write_input_file,
    collect_sorted,
    df_from_tuples,
)
from tests.comparison import assert_same_rows

TWO_YEAR_BARS = make_bars("A", [1]) + make_bars("A", [2], first=400)


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_creates_missing_table_with_schema_and_preserves_existing_table(spark, lake):
    table = lake.store.table(PRICES)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_same_rows(table.create().read(), make_df(spark, PRICES))
    table.replace(make_df(spark, PRICES, TWO_YEAR_BARS))
    assert [table.read().count() for table in lake.store.ensure_tables()] == [2, 0, 0]


def test_failed_write_preserves_existing_rows(spark, lake):
    table = lake.store.table(PRICES)
    table.replace(make_df(spark, PRICES, TWO_YEAR_BARS))
    with pytest.raises(PySparkException, match="disk full"):
        table.rewrite(
            lambda df: df.withColumn(
                "volume", when(df.close > 1, raise_error("disk full"))
            )
        )
    assert collect_sorted(table.read(), "close") == [1, 2]


def test_concurrent_write_conflict_fails_second_commit(spark, lake):
    table = lake.store.table(PRICES).create()

    def commit_concurrent_write(df):
        table.replace(make_df(spark, PRICES, TWO_YEAR_BARS))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(commit_concurrent_write)
    assert table.read().count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.store.table(PRICES)
    table.replace(make_df(spark, PRICES, TWO_YEAR_BARS))
    first_year_files = get_input_files(table.read(end=day(0)))
    second_year_files = get_input_files(table.read(start=day(400)))

    assert upsert_into(table, make_df(spark, PRICES)) == 0
    assert get_input_files(table.read()) == first_year_files | second_year_files

    assert (
        upsert_into(
            table,
            with_audit_timestamps(
                make_df(spark, PRICES, make_bars("A", [3, 4], first=400)), NOW
            ),
        )
        == 2
    )
    assert collect_sorted(table.read(), "close") == [1, 3, 4]
    assert (
        get_input_files(table.read()) & (first_year_files | second_year_files)
        == first_year_files
    )
    assert {Path(urlparse(folder).path) for folder in table.unused_folders()} == {
        path.parent for path in second_year_files
    }


def test_adopted_files_are_read_in_place_and_never_modified(spark, lake, tmp_path):
    write_input_file(tmp_path, PRICES, TWO_YEAR_BARS)
    inputs = Inputs(spark, tmp_path)
    table = lake.store.table(PRICES).create(adopt=inputs.path(PRICES))
    assert get_input_files(table.read()) == get_input_files(inputs.prices)
    upsert_into(table, make_df(spark, PRICES, make_bars("A", [5])))
    assert collect_sorted(table.read(), "close") == [2, 5]
    assert collect_sorted(inputs.prices, "close") == [1, 2]


def test_catalog_view_reflects_append_and_replace_loads(spark, lake):
    table = lake.raw.create().table(PRICES).create()
    prices_df = make_df(spark, PRICES, TWO_YEAR_BARS)
    view_name = table.register()
    assert_same_rows(spark.table(view_name), make_df(spark, PRICES))
    for mode, load_id, expected_count in [
        ("append", "a", 2),
        ("append", "a", 2),
        ("append", "b", 4),
        ("replace", None, 2),
    ]:
        table.load(prices_df, mode, load_id)
        assert spark.table(view_name).count() == expected_count
    assert_same_rows(spark.table(view_name), prices_df)
    with pytest.raises(ValueError, match="mode"):
        table.load(prices_df, "overwrite")


@pytest.mark.parametrize("grain, periods", [("year", 1), ("month", 2), ("day", 4)])
def test_files_are_partitioned_by_date_and_sorted_by_key(spark, grain, periods):
    table = Lake.scratch(spark, PartitionLayout(grain)).raw.table(PRICES)
    table.replace(
        make_df(
            spark,
            PRICES,
            [bar for n in range(40) for bar in make_bars(str(n), [1] * 4, first=29)][
                ::-1
            ],
        )
    )
    assert len({path.parent for path in get_input_files(table.read())}) == periods
    for path in get_input_files(table.read()):
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(list(BAR_KEY)).to_pylist()
        ]
        assert keys == sorted(keys)


def test_export_writes_each_fund_to_a_single_file_and_overwrites_on_rerun(
    spark, tmp_path
):
    prices_df = make_df(
        spark,
        PRICES,
        [bar for ticker in "ABCD" for bar in make_bars(ticker, [1, None, 3])],
    ).repartition(6)
    for tracked_tickers in ("ABCD", "ABCZ"):
        funds_df = make_df(
            spark, FUNDS, [{"ticker": ticker} for ticker in tracked_tickers]
        )
        export = export_price_series(prices_df, funds_df, str(tmp_path))
    exported_tickers = []
    for path in get_input_files(export.read()):
        rows = pq.ParquetFile(path).read().to_pylist()
        tickers = sorted({row["ticker"] for row in rows})
        assert [(row["ticker"], row["day_no"]) for row in rows] == [
            (t, n) for t in tickers for n in (1, 2, 3)
        ]
        exported_tickers += tickers
    assert sorted(exported_tickers) == ["A", "B", "C"]


def test_tsv_round_trip_is_lossless(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        '"quoted", text',
        "a\tb\nc\r\nd\re",
        r"\N",
        "\\",
        r"\\n\t",
        "\0",
        "基金\u2028😀",
    ]
    updated_at = datetime(2025, 3, 9, 2, 30, 1, 123456)
    rows = [
        make_dividend("0007", offset, -0.0001, short_name=name, updated_at=updated_at)
        for offset, name in enumerate(names)
    ]
    original_df = make_df(spark, DIVIDENDS, rows)
    tsv_source = TsvSource(spark, str(tmp_path))
    tsv_source.write(DIVIDENDS, original_df)

    assert_same_rows(tsv_source.read(DIVIDENDS), original_df)
    string_date_spec = replace(
        DIVIDENDS, columns={**DIVIDENDS.columns, "ex_date": "string"}
    )
    assert_same_rows(
        extract_table(tsv_source, string_date_spec, date_columns=["ex_date"]),
        original_df,
    )
    with pytest.raises(ValueError, match="no column"):
        extract_table(tsv_source, DIVIDENDS, date_columns=["trade_date"])


@pytest.mark.parametrize(
    "line, complaint", [("A", "2 fields"), ("A\tsoon", "not a date")]
)
def test_malformed_tsv_raises_on_read(spark, tmp_path, line, complaint):
    (tmp_path / "days").write_text(f"{line}\n")
    with pytest.raises(PySparkException, match=complaint):
        TsvSource(spark, str(tmp_path)).read(
            TableSpec("days", {"ticker": "string", "day": "date"})
        ).collect()


def test_jdbc_read_is_partitioned_by_date_range(spark):
    mock_spark = Mock()
    bounds_df = df_from_tuples(
        spark, "low date, high date", [(date(2020, 1, 2), day(0))]
    )
    mock_spark.read.load.side_effect = [
        bounds_df,
        make_df(spark, PRICES, TWO_YEAR_BARS).withColumn("id", lit(1)),
    ]
    result_df = JdbcSource(
        mock_spark, "jdbc:example", table_names={"prices": "daily_bars"}, connections=4
    ).read(PRICES)

    assert_same_rows(result_df, make_df(spark, PRICES, TWO_YEAR_BARS))
    partition_options = {
        "partitionColumn": "trade_date",
        "lowerBound": "2020-01-02",
        "upperBound": "2024-01-01",
    }
    options = mock_spark.read.load.call_args.kwargs
    assert (
        options.items()
        >= {"dbtable": "daily_bars", "numPartitions": "4", **partition_options}.items()
    )


def test_shared_dir_must_be_configured_on_a_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
