"""Jobs over the share-price feed: indicators, cleaned prices, yearly market
KPIs, profiles, per-ticker extracts and stacking of per-bank feeds.

The ``*_SQL`` constants state the same results in plain SQL over the raw
``share_prices`` table, for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankwatch.operators import market as mk
from bankwatch.schemas import SHARE_PRICES
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore.default(spark)


def price_indicators_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price records with volatility, moving averages and risk flag, not stored."""
    return mk.price_indicators(raw.share_prices(spark, data_dir))


def clean_prices_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily price table, not stored."""
    return mk.clean_prices(price_indicators_frame(spark, data_dir))


def price_indicators(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``price_indicators``: the latest feed records with indicators."""
    return _store(spark, store).save(price_indicators_frame(spark, data_dir), "price_indicators")


def clean_prices(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``stock_prices`` (and a CSV copy)."""
    return _store(spark, store).save(clean_prices_frame(spark, data_dir), "stock_prices", csv=True)


def kpi_stock_performance(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``kpi_stock_performance`` (and a CSV copy)."""
    kpis = mk.yearly_market_kpis(clean_prices_frame(spark, data_dir))
    return _store(spark, store).save(kpis, "kpi_stock_performance", csv=True)


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned prices per bank and ticker: days, close range, means."""
    return mk.stock_summary(clean_prices_frame(spark, data_dir)).orderBy("Bank", "Ticker")


def distinct_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banks of the cleaned prices with the number of calendar years each has prices in."""
    return mk.distinct_banks(clean_prices_frame(spark, data_dir))


def compound_price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's price path rebuilt by compounding its daily returns from the first close."""
    return mk.compound_price_path(mk.latest_prices(raw.share_prices(spark, data_dir)))


def write_ticker_extracts(indicators: DataFrame, path: str) -> None:
    """Write the extracts to the new folder ``path``: one folder per Ticker, key in the folder name."""
    indicators.hint("rebalance", "Ticker").write.partitionBy("Ticker").parquet(path)


def read_ticker_extracts(spark: SparkSession, path: str) -> DataFrame:
    """All extracts read back together, Ticker restored from the folder names."""
    back = (
        spark.read.option("basePath", path)
        .schema(
            "Date date, Bank string, Open double, High double, Low double, Close double, "
            "Volume bigint, Daily_Return double, Volatility_30d double, MA_50 double, "
            "MA_200 double, Risk_Flag string, Ticker string"
        )
        .parquet(path)
    )
    return back.select(*mk.INDICATOR_COLUMNS)


def ticker_extracts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write one price extract per ticker, with indicators, and read them back."""
    path = _store(spark, store).new_path("extracts", "ticker_extracts")
    write_ticker_extracts(price_indicators_frame(spark, data_dir), path)
    return read_ticker_extracts(spark, path)


def union_feeds(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Stack price feeds stored as Parquet folders, keeping every record including repeats.

    One scan reads all of them, however many there are, and binds columns by name. A
    folder may be a pattern such as ``/feeds/bank=*``.
    """
    return spark.read.schema(SHARE_PRICES).parquet(*folders)


def _nn(c: str) -> str:
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"


# The latest feed record per (Bank, Date), NaN read as null.
LATEST_PRICES_SQL = f"""
SELECT Date, Bank, Ticker, {_nn('Open')} AS Open, {_nn('High')} AS High, {_nn('Low')} AS Low,
  {_nn('Close')} AS Close, Volume, {_nn('Daily_Return')} AS Daily_Return, Received_At
FROM share_prices
QUALIFY row_number() OVER (PARTITION BY Bank, Date ORDER BY Received_At DESC) = 1
"""


def _ma_sql(n: int) -> str:
    frame = f"OVER (PARTITION BY Bank ORDER BY Date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN count(Close) {frame} = {n} THEN "
        f"CAST(round_even(CAST(sum(CAST(round(Close * 100) AS BIGINT)) {frame} AS DECIMAL(38, 6)) / {n}, 0)"
        f" AS DOUBLE) / 100 END"
    )


# Price indicators over the latest records.
PRICE_INDICATORS_SQL = f"""
WITH p AS ({LATEST_PRICES_SQL}), v AS (
  SELECT Date, Bank, Ticker, Open, High, Low, Close, Volume, Daily_Return,
    CASE WHEN count(Daily_Return) OVER w30 = 30 THEN stddev_samp(Daily_Return) OVER w30 * sqrt(252) END
      AS Volatility_30d,
    {_ma_sql(50)} AS MA_50,
    {_ma_sql(200)} AS MA_200
  FROM p
  WINDOW w30 AS (PARTITION BY Bank ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN Volatility_30d > 0.30 THEN 'High' WHEN Volatility_30d > 0.15 THEN 'Medium' ELSE 'Low' END
  AS Risk_Flag
FROM v
"""

# The cleaned price table.
CLEAN_PRICES_SQL = f"""
WITH i AS ({PRICE_INDICATORS_SQL})
SELECT Date, Bank, Ticker, Open, High, Low, Close, Volume, Daily_Return,
  coalesce(Volatility_30d, 0.0) AS Volatility_30d, coalesce(MA_50, Close) AS MA_50,
  coalesce(MA_200, Close) AS MA_200, Risk_Flag,
  CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
  CAST(month(Date) AS INTEGER) AS Month, concat(year(Date), 'Q', quarter(Date)) AS YearQ
FROM i WHERE Close IS NOT NULL AND Close > 0 AND Volume IS NOT NULL
"""

# Yearly market KPIs over the cleaned prices.
KPI_STOCK_PERFORMANCE_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL}), d AS (
  SELECT *, Close / max(Close) OVER (PARTITION BY Bank, Year ORDER BY Date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd,
    Daily_Return - 0.02 / 252 AS e
  FROM c
), a AS (
  SELECT Bank, Year, avg(e) AS m, stddev_samp(e) AS sd, product(1 + Daily_Return) AS g, min(dd) AS mdd,
    avg(Volatility_30d) AS vol
  FROM d GROUP BY Bank, Year
)
SELECT Bank, Year,
  CASE WHEN sd IS NOT NULL AND sd >= 1e-12 THEN round_even(m / sd * sqrt(252) * 1000, 0) / 1000 + 0.0
       ELSE 0.0 END AS Sharpe_Ratio,
  round_even((g - 1) * 100 * 100, 0) / 100 + 0.0 AS Annual_Return_Pct,
  round_even(mdd * 100 * 100, 0) / 100 + 0.0 AS Max_Drawdown_Pct,
  round_even(vol * 100 * 100, 0) / 100 + 0.0 AS Avg_Volatility_Pct
FROM a
"""

# Price profile per bank and ticker, halves rounded away from zero.
STOCK_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL})
SELECT Bank, Ticker, CAST(count(*) AS BIGINT) AS trading_days,
  round(min(Close) * 100) / 100 + 0.0 AS min_close, round(max(Close) * 100) / 100 + 0.0 AS max_close,
  round(CAST(sum(CAST(round(Close * 100) AS BIGINT)) AS DOUBLE) / count(Close) / 100 * 100) / 100 + 0.0
    AS avg_close,
  round(avg(Volatility_30d) * 100 * 100) / 100 + 0.0 AS avg_vol_pct
FROM c GROUP BY Bank, Ticker ORDER BY Bank, Ticker
"""

# Distinct banks and their number of years with prices.
DISTINCT_BANKS_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL})
SELECT Bank, CAST(count(DISTINCT Year) AS BIGINT) AS years FROM c GROUP BY Bank
"""

# The per-ticker extracts read back: the indicator rows.
TICKER_EXTRACTS_SQL = PRICE_INDICATORS_SQL

