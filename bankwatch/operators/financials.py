"""Quarterly statements: cleaning and the quarterly KPI table.

Per-bank windows are keyed by ``Bank`` and ordered by ``(Year, Quarter)``; a
bank's panel holds at most a few dozen quarters, so each window partition is
small however many banks there are. The windows are keyed so that they all
share one exchange on Bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.rounding import nan_to_null, round_even
from bankwatch.operators.records import latest_record
from bankwatch.schemas import STATEMENT_MEASURES

CLEAN_FINANCIALS_COLUMNS = [
    "Quarter",
    "Date",
    "Bank",
    *STATEMENT_MEASURES,
    "Year",
    "Profit_Margin_Pct",
    "NPA_Health",
]

KPI_FINANCIALS_COLUMNS = [
    *CLEAN_FINANCIALS_COLUMNS,
    "Revenue_Growth_Pct",
    "Income_Growth_Pct",
    "Efficiency_Score",
    "Revenue_YoY_Pct",
    "Profitability_Rating",
    "NPA_QoQ_Change",
    "NPA_Trend",
    "Capital_Buffer_Pct",
    "Basel_Status",
]


def latest_filings(statements: DataFrame) -> DataFrame:
    """Per (Bank, Quarter text), the filing with the latest Filed_At.

    The choice is an aggregate that combines repeated filings map-side; the
    per-bank windows that follow then share a single exchange on Bank.
    """
    return latest_record(statements, ["Bank", "Quarter"], "Filed_At")


def clamp(col, lo=None, hi=None):
    """Clamp to [lo, hi]; unlike ``greatest``/``least`` a null stays null."""
    out = col
    if lo is not None:
        out = F.when(out < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(float(hi))).otherwise(out)
    return out


def profit_margin(income, revenue):
    """Net income over revenue in percent, 2 places; null on zero revenue."""
    return round_even(F.try_divide(income, revenue) * F.lit(100.0), 2)


def clean_financials(
    statements: DataFrame,
    revenue_floor: float = 0.0,
    npa_bounds: tuple[float, float] = (0.0, 15.0),
    capital_bounds: tuple[float, float] = (8.0, 25.0),
) -> DataFrame:
    """Latest filing per quarter, complete rows only, ratios clamped.

    Adds Year and Quarter (int) of Date, Profit_Margin_Pct and NPA_Health.
    """
    latest = latest_filings(statements)
    measures = {m: nan_to_null(F.col(m)) for m in STATEMENT_MEASURES}
    complete = latest.withColumns(measures).dropna(how="any", subset=STATEMENT_MEASURES)
    clamped = complete.withColumns(
        {
            "Revenue_Bn": clamp(F.col("Revenue_Bn"), lo=revenue_floor),
            "NPA_Ratio_Pct": clamp(F.col("NPA_Ratio_Pct"), *npa_bounds),
            "Capital_Ratio_Pct": clamp(F.col("Capital_Ratio_Pct"), *capital_bounds),
        }
    )
    return clamped.select(
        F.quarter("Date").alias("Quarter"),
        "Date",
        "Bank",
        *STATEMENT_MEASURES,
        F.year("Date").alias("Year"),
        profit_margin(F.col("Net_Income_Bn"), F.col("Revenue_Bn")).alias(
            "Profit_Margin_Pct"
        ),
        rules.npa_health(F.col("NPA_Ratio_Pct")).alias("NPA_Health"),
    )


def growth_pct(x, previous):
    """``(x / previous - 1) * 100``, unrounded; null without a non-zero base."""
    return (F.try_divide(x, previous) - F.lit(1.0)) * F.lit(100.0)


def kpi_financials(
    financials: DataFrame, capital_minimum: float = 8.0, partition_by=("Bank",)
) -> DataFrame:
    """Quarterly KPIs: growth, efficiency, ratings, NPA change and capital buffer.

    'Previous' is the preceding row present for the bank, even across a gap;
    year-on-year growth compares with the preceding row of the same quarter
    number. ``partition_by`` lets scenario runs key the panel by scenario too.
    """
    keys = list(partition_by)
    w = Window.partitionBy(*keys).orderBy("Year", "Quarter")
    wy = Window.partitionBy(*keys, "Quarter").orderBy("Year")
    margin = F.col("Profit_Margin_Pct")
    change = round_even(F.col("NPA_Ratio_Pct") - F.lag("NPA_Ratio_Pct").over(w), 3)
    out = financials.withColumns(
        {
            "Revenue_Growth_Pct": growth_pct(
                F.col("Revenue_Bn"), F.lag("Revenue_Bn").over(w)
            ),
            "Income_Growth_Pct": growth_pct(
                F.col("Net_Income_Bn"), F.lag("Net_Income_Bn").over(w)
            ),
            "Efficiency_Score": round_even(F.lit(100.0) - F.col("Cost_to_Income"), 2),
            "Revenue_YoY_Pct": growth_pct(
                F.col("Revenue_Bn"), F.lag("Revenue_Bn").over(wy)
            ),
            "Profitability_Rating": rules.profitability_rating(margin),
            "NPA_QoQ_Change": change,
        }
    )
    return out.withColumns(
        {
            "NPA_Trend": rules.npa_trend(F.col("NPA_QoQ_Change")),
            "Capital_Buffer_Pct": round_even(
                F.col("Capital_Ratio_Pct") - F.lit(float(capital_minimum)), 2
            ),
            "Basel_Status": rules.basel_status(F.col("Capital_Ratio_Pct")),
        }
    )


def edition_differences(first: DataFrame, current: DataFrame) -> DataFrame:
    """Every measure that differs between two editions of the KPI table, null counting as equal to null.

    A quarter that one edition lacks has null there for all measures.
    """
    keys = ["Bank", "Year", "Quarter"]
    measures = [name for name, kind in current.dtypes if kind == "double"]
    side = lambda df, name: df.select(*keys, F.struct(*measures).alias(name))
    both = side(first, "_first").join(side(current, "_current"), keys, "full")
    changes = F.array(*[
        F.struct(F.lit(m).alias("Measure"), F.col(f"_first.{m}").alias("First_Value"), F.col(f"_current.{m}").alias("Current_Value"))
        for m in measures
    ])
    return both.select(*keys, F.inline(changes)).where(~F.col("First_Value").eqNullSafe(F.col("Current_Value")))
