"""Completeness checks of the feeds against their expected calendars.

Expected dates are generated per bank with ``explode(sequence(...))`` and the
delivered keys are removed with a left anti-join, so no pairs are formed and
each bank's calendar is only as long as its listed period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.calendar import index_quarter, index_year, is_weekday, quarter_index
from bankwatch.operators.scenarios import DEFAULT_END, DEFAULT_START


def missing_trading_days(
    banks: DataFrame, prices: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Weekdays of each listed bank's period in [start, end] with no price record."""
    lo = F.greatest(F.col("Listed_On"), F.lit(start).cast("date"))
    hi = F.least(F.coalesce(F.col("Delisted_On"), F.lit(end).cast("date")), F.lit(end).cast("date"))
    listed = banks.where(F.col("Listed_On").isNotNull()).select("Bank", lo.alias("_lo"), hi.alias("_hi"))
    expected = (
        listed.where(F.col("_lo") <= F.col("_hi"))
        .select("Bank", F.explode(F.sequence("_lo", "_hi")).alias("Date"))
        .where(is_weekday(F.col("Date")))
    )
    delivered = prices.select("Bank", "Date").distinct()
    return expected.join(delivered, ["Bank", "Date"], "left_anti")


def missing_quarters(statements: DataFrame) -> DataFrame:
    """Quarters strictly inside each bank's run of filed quarters with no filing."""
    filed = statements.select(
        "Bank", quarter_index(F.year("Date"), F.quarter("Date")).alias("_q")
    )
    bounds = filed.groupBy("Bank").agg(F.min("_q").alias("_lo"), F.max("_q").alias("_hi"))
    inside = bounds.where(F.col("_hi") - F.col("_lo") >= 2).select(
        "Bank", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("_q")
    )
    gaps = inside.join(filed, ["Bank", "_q"], "left_anti")
    return gaps.select(
        "Bank", index_year(F.col("_q")).alias("Year"), index_quarter(F.col("_q")).alias("Quarter")
    )
