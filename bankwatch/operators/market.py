"""Share prices: latest records, rolling indicators, cleaning and yearly KPIs.

Record choice is an aggregate on (Bank, Date) that combines repeated
deliveries map-side, so even a record re-sent millions of times reaches the
shuffle once per task. After it, a bank's daily series is bounded by the
calendar (about 260 rows a year): it is hash-partitioned by ``Bank`` once and
every later step (rolling windows, the yearly drawdown window and the yearly
aggregate) reuses that partitioning. Moving averages are running sums of
integer cents minus their value ``n`` rows back, so they cost O(rows) whatever
the window length, and are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.calendar import year_quarter_label
from bankwatch.functions.rounding import cents, nan_to_null, round_even, round_half_up
from bankwatch.operators.records import latest_record

PRICE_DOUBLES = ["Open", "High", "Low", "Close", "Daily_Return"]

INDICATOR_COLUMNS = [
    "Date",
    "Bank",
    "Ticker",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Daily_Return",
    "Volatility_30d",
    "MA_50",
    "MA_200",
    "Risk_Flag",
]


def latest_prices(prices: DataFrame) -> DataFrame:
    """One record per (Bank, Date), the latest by Received_At; NaN read as null."""
    latest = latest_record(prices, ["Bank", "Date"], "Received_At")
    return latest.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_DOUBLES})


def rolling_volatility(returns: Column, window: Window, n: int = 30, periods: int = 252) -> Column:
    """Sample deviation of the last ``n`` returns, annualised; null unless all are present."""
    frame = window.rowsBetween(-(n - 1), 0)
    return F.when(
        F.count(returns).over(frame) == n,
        F.stddev_samp(returns).over(frame) * F.lit(math.sqrt(periods)),
    )


def moving_average(close: Column, window: Window, n: int) -> Column:
    """Mean of the last ``n`` closes, exact on 2-place values, rounded half to even.

    Null unless the frame holds ``n`` non-null closes. The mean is taken from
    running sums of integer cents, so it is exact and O(1) per row.
    """
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(cents(close)).over(running)
    count = F.count(close).over(running)
    frame_total = total - F.coalesce(F.lag(total, n).over(window), F.lit(0))
    frame_count = count - F.coalesce(F.lag(count, n).over(window), F.lit(0))
    mean_cents = F.bround(frame_total.cast("decimal(38,0)") / F.lit(n), 0)
    return F.when(frame_count == n, mean_cents.cast("double") / F.lit(100.0))


def price_indicators(
    prices: DataFrame,
    vol_window: int = 30,
    ma_windows: tuple[int, int] = (50, 200),
) -> DataFrame:
    """Latest price records with 30-day volatility, two moving averages and a risk flag."""
    latest = latest_prices(prices)
    w = Window.partitionBy("Bank").orderBy("Date")
    short, long_ = ma_windows
    out = latest.withColumns(
        {
            "Volatility_30d": rolling_volatility(F.col("Daily_Return"), w, vol_window),
            "MA_50": moving_average(F.col("Close"), w, short),
            "MA_200": moving_average(F.col("Close"), w, long_),
        }
    )
    return out.withColumn("Risk_Flag", rules.risk_flag(F.col("Volatility_30d"))).select(
        *INDICATOR_COLUMNS
    )


def clean_prices(indicators: DataFrame) -> DataFrame:
    """Valid prices only, indicator warm-up filled, calendar columns added."""
    close = nan_to_null(F.col("Close"))
    kept = indicators.where(close.isNotNull() & (close > 0) & F.col("Volume").isNotNull())
    return kept.withColumns(
        {
            "Volatility_30d": F.coalesce(F.col("Volatility_30d"), F.lit(0.0)),
            "MA_50": F.coalesce(F.col("MA_50"), F.col("Close")),
            "MA_200": F.coalesce(F.col("MA_200"), F.col("Close")),
            "Year": F.year("Date"),
            "Quarter": F.quarter("Date"),
            "Month": F.month("Date"),
        }
    ).withColumn("YearQ", year_quarter_label(F.col("Year"), F.col("Quarter")))


def yearly_market_kpis(
    prices: DataFrame,
    keys=("Bank",),
    return_col: str = "Daily_Return",
    close_col: str = "Close",
    risk_free: float = 0.02,
    periods: int = 252,
    with_volatility: bool = True,
) -> DataFrame:
    """Per key and year: Sharpe ratio, annual return, maximum drawdown, mean volatility."""
    keys = list(keys)
    w = (
        Window.partitionBy(*keys, "Year")
        .orderBy("Date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    r = F.col(return_col)
    excess = r - F.lit(risk_free / periods)
    drawdown = F.try_divide(F.col(close_col), F.max(close_col).over(w)) - F.lit(1.0)
    staged = prices.withColumn("_drawdown", drawdown).withColumn("_excess", excess)
    aggs = [
        F.avg("_excess").alias("_mean"),
        F.stddev_samp("_excess").alias("_sd"),
        F.product(F.lit(1.0) + r).alias("_growth"),
        F.min("_drawdown").alias("_dd"),
    ]
    if with_volatility:
        aggs.append(F.avg("Volatility_30d").alias("_vol"))
    agg = staged.groupBy(*keys, "Year").agg(*aggs)
    sd = F.col("_sd")
    sharpe = F.when(
        sd.isNotNull() & (sd >= 1e-12),
        round_even(F.col("_mean") / sd * F.lit(math.sqrt(periods)), 3),
    ).otherwise(F.lit(0.0))
    cols = [
        *keys,
        "Year",
        sharpe.alias("Sharpe_Ratio"),
        round_even((F.col("_growth") - F.lit(1.0)) * F.lit(100.0), 2).alias("Annual_Return_Pct"),
        round_even(F.col("_dd") * F.lit(100.0), 2).alias("Max_Drawdown_Pct"),
    ]
    if with_volatility:
        cols.append(round_even(F.col("_vol") * F.lit(100.0), 2).alias("Avg_Volatility_Pct"))
    return agg.select(*cols)


def stock_summary(prices: DataFrame) -> DataFrame:
    """Trading days, close range, mean close and mean volatility per bank and ticker."""
    agg = prices.groupBy("Bank", "Ticker").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min("Close").alias("_min"),
        F.max("Close").alias("_max"),
        F.sum(cents(F.col("Close"))).alias("_cents"),
        F.count("Close").alias("_n"),
        F.avg("Volatility_30d").alias("_vol"),
    )
    return agg.select(
        "Bank",
        "Ticker",
        F.col("trading_days").cast("long").alias("trading_days"),
        round_half_up(F.col("_min"), 2).alias("min_close"),
        round_half_up(F.col("_max"), 2).alias("max_close"),
        round_half_up(F.try_divide(F.col("_cents").cast("double"), F.col("_n")) / F.lit(100.0), 2).alias(
            "avg_close"
        ),
        round_half_up(F.col("_vol") * F.lit(100.0), 2).alias("avg_vol_pct"),
    )


def distinct_banks(prices: DataFrame) -> DataFrame:
    """Distinct banks with the number of calendar years each has prices in."""
    return prices.groupBy("Bank").agg(F.count_distinct("Year").cast("long").alias("years"))


def compound_price_path(prices: DataFrame) -> DataFrame:
    """Each bank's path rebuilt from its first close by compounding daily returns.

    The first row keeps its close (its return is ignored); a null return counts
    as 0, and a null first close makes the whole path null.
    """
    w = Window.partitionBy("Bank").orderBy("Date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    factor = F.when(first, F.col("Close")).otherwise(
        F.lit(1.0) + F.coalesce(F.col("Daily_Return"), F.lit(0.0))
    )
    start = F.first("Close").over(running)
    path = F.when(start.isNotNull(), F.product(factor).over(running))
    return prices.select("Bank", "Date", "Daily_Return", path.alias("Path_Close"))


def systemic_risk(prices: DataFrame, tail: float = 0.05) -> DataFrame:
    """Per bank and year: mean return on the sector's worst days, and beta against the sector.

    The sector's return of a day is the plain mean over all banks. A year's worst days are
    the ``tail`` share of its days with the lowest one, earlier days first among equals. The
    sector is one row per day, so joining it back costs little however many banks there are.
    """
    close = F.col("Close")
    valid = latest_prices(prices).where((close > 0) & F.col("Volume").isNotNull() & F.col("Daily_Return").isNotNull())
    returns = valid.select("Bank", "Date", F.year("Date").alias("Year"), "Daily_Return")
    # Decimal means do not depend on the order or number of rows, so equal days stay equal.
    total, n = F.sum(F.col("Daily_Return").cast("decimal(18,12)")), F.count(F.lit(1))
    mean = (total.cast("decimal(28,12)") / n.cast("decimal(10,0)")).cast("double")
    sector = returns.groupBy("Date").agg(mean.alias("_sector"))
    year = Window.partitionBy(F.year("Date"))
    place = F.row_number().over(year.orderBy("_sector", "Date"))
    worst = place <= F.ceil(F.lit(tail) * F.count(F.lit(1)).over(year))
    days = sector.select("Date", "_sector", worst.alias("_worst"))
    own, all_banks, bad = F.col("Daily_Return"), F.col("_sector"), F.col("_worst")
    beta = F.covar_pop(own, all_banks) / F.var_pop(all_banks)
    return returns.join(days, "Date").groupBy("Bank", "Year").agg(
        F.count_if(bad).alias("Worst_Days"),
        (F.avg(F.when(bad, own)) * F.lit(100.0)).alias("Tail_Return_Pct"),
        F.when(F.min(all_banks) < F.max(all_banks), beta).alias("Sector_Beta"),
    )


def var_backtest(prices: DataFrame, window: int = 250, rank: int = 3) -> DataFrame:
    """Per bank and year: days on which the return fell below the value at risk of the days before.

    A day's value at risk is the ``rank``-th lowest of the ``window`` returns just before it.
    Days with fewer returns before them are not tested. Up to 4 exceptions a year are green,
    up to 9 amber.
    """
    valid = latest_prices(prices).where((F.col("Close") > 0) & F.col("Volume").isNotNull() & F.col("Daily_Return").isNotNull())
    before = Window.partitionBy("Bank").orderBy("Date").rowsBetween(-window, -1)
    own = F.col("Daily_Return")
    past = valid.select("Bank", F.year("Date").alias("Year"), own, F.collect_list(own).over(before).alias("_past"))
    tested = past.where(F.size("_past") == window)
    excess = F.get(F.sort_array("_past"), F.lit(rank - 1)) - own
    years = tested.select("Bank", "Year", F.when(excess > 0, excess).alias("_excess")).groupBy("Bank", "Year").agg(
        F.count(F.lit(1)).alias("Tested_Days"),
        F.count("_excess").alias("Exceptions"),
        (F.max("_excess") * F.lit(100.0)).alias("Worst_Excess_Pct"),
    )
    n = F.col("Exceptions")
    return years.withColumn("Zone", F.when(n <= 4, "green").when(n <= 9, "amber").otherwise("red"))
