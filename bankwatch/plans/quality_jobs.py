"""Data-quality jobs over the raw feeds.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankwatch.operators import quality
from bankwatch.sources import raw


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery profile of the share-price feed per bank: records, days, repeats, corrections, late records."""
    return quality.price_feed_quality(raw.share_prices(spark, data_dir))


def capital_breaches(spark: SparkSession, data_dir: str, minimum: float = 10.5) -> DataFrame:
    """Latest filings whose capital ratio as filed is below the 10.5% minimum, with the shortfall."""
    return quality.capital_breaches(raw.quarterly_statements(spark, data_dir), minimum)


def statement_consistency(spark: SparkSession, data_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Latest filings whose cost-to-income ratio disagrees with their cost and revenue."""
    return quality.statement_consistency(raw.quarterly_statements(spark, data_dir), tolerance)


# Delivery problems of the price feed per bank.
PRICE_FEED_QUALITY_SQL = """
WITH r AS (
  SELECT Date, Bank, Ticker, Open, High, Low, Close, Volume, Daily_Return, Received_At, count(*) AS copies
  FROM share_prices GROUP BY ALL
), d AS (
  SELECT Bank, Date, sum(copies) AS records, count(*) AS versions,
    sum(CASE WHEN CAST(Received_At AS DATE) > Date + INTERVAL 1 DAY THEN copies ELSE 0 END) AS late
  FROM r GROUP BY Bank, Date
)
SELECT Bank, CAST(sum(records) AS BIGINT) AS Records, CAST(count(*) AS BIGINT) AS Days,
  CAST(sum(records) - sum(versions) AS BIGINT) AS Repeats,
  CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS Corrected_Days,
  CAST(sum(late) AS BIGINT) AS Late_Records
FROM d GROUP BY Bank
"""

# Latest filings below the 10.5% capital minimum, before any clamping.
CAPITAL_BREACHES_SQL = """
WITH l AS (
  SELECT * FROM quarterly_statements
  QUALIFY row_number() OVER (PARTITION BY Bank, Quarter ORDER BY Filed_At DESC) = 1
)
SELECT Bank, CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
  Capital_Ratio_Pct, round_even((10.5 - Capital_Ratio_Pct) * 100, 0) / 100 + 0.0 AS Shortfall_Pct
FROM l WHERE (isfinite(Capital_Ratio_Pct) OR isinf(Capital_Ratio_Pct)) AND Capital_Ratio_Pct < 10.5
"""

# Latest filings whose stated cost-to-income is more than 0.5 points off cost / revenue.
STATEMENT_CONSISTENCY_SQL = """
WITH l AS (
  SELECT * FROM quarterly_statements
  QUALIFY row_number() OVER (PARTITION BY Bank, Quarter ORDER BY Filed_At DESC) = 1
), g AS (
  SELECT *, CASE WHEN Revenue_Bn = 0 OR isnan(Revenue_Bn) OR isnan(Operating_Cost_Bn) THEN NULL
    ELSE Operating_Cost_Bn / Revenue_Bn * 100 END AS implied FROM l
), d AS (
  SELECT *, CASE WHEN isnan(Cost_to_Income) THEN NULL ELSE Cost_to_Income - implied END AS gap FROM g
)
SELECT Bank, Quarter, Date, Revenue_Bn, Operating_Cost_Bn, Cost_to_Income,
  round_even(implied * 100, 0) / 100 + 0.0 AS Implied_Cost_to_Income,
  round_even(gap * 100, 0) / 100 + 0.0 AS Gap_Pct_Points
FROM d WHERE abs(gap) > 0.5
"""
