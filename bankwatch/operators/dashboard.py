"""Dashboard views over the KPI tables and the loan book.

Segment views and the drill-down first total the loan book by every dimension
together, then turn those few totals into one row per dimension or subtotal level
and add them up. Each loan is read once and never multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.calendar import period_label
from bankwatch.functions.rounding import cents


def _totals(loans: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Loans, exposure in cents, known NPA flags and their sum per combination of ``dims``."""
    return loans.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(F.col("Amount")).cast("decimal(20,0)")).alias("_cents"),
        F.count("Is_NPA").alias("_known"),
        F.sum("Is_NPA").alias("_npa"),
    )


def _sums() -> list[Column]:
    return [
        F.sum("_n").cast("long").alias("n"),
        F.sum(F.col("_cents").cast("decimal(38,0)")).alias("_cents"),
        F.sum("_known").alias("_known"),
        F.sum("_npa").alias("_npa"),
    ]


def _segments(loans: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The totals per (dim, value) of each dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in dims])
    each = _totals(loans, dims).select(F.inline(pairs), "_n", "_cents", "_known", "_npa")
    return each.groupBy("dim", "value").agg(*_sums())


def npa_by_segment(loans: DataFrame, dims: Sequence[str] = ("Loan_Type", "Region")) -> DataFrame:
    """Loan count and unrounded NPA rate per value of each dimension; null is a value."""
    rate = F.try_divide(F.col("_npa").cast("double"), F.col("_known").cast("double")) * F.lit(100.0)
    return _segments(loans, dims).select("dim", "value", "n", rate.alias("npa_rate_pct"))


def portfolio_mix(
    loans: DataFrame, dims: Sequence[str] = ("Loan_Type", "Region", "Status")
) -> DataFrame:
    """Count, exposure and exposure share per value of each dimension."""
    total = F.sum("_cents").over(Window.partitionBy("dim"))
    return _segments(loans, dims).select(
        "dim",
        "value",
        "n",
        (F.col("_cents").cast("double") / F.lit(100.0)).alias("exposure"),
        F.try_divide(F.col("_cents").cast("double"), total.cast("double")).alias("share"),
    )


def loan_drilldown(loans: DataFrame, banks: Sequence[str] | None = None) -> DataFrame:
    """Bank > loan type > region totals with subtotals at each level and a grand total.

    ``level`` is 0 for (Bank, Loan_Type, Region), 1 per (Bank, Loan_Type), 2 per
    Bank and 3 for the grand total, so a null Region in the data stays apart
    from the subtotal rows.
    """
    src = loans if banks is None else loans.where(F.col("Bank").isin(list(banks)))
    dims = ("Bank", "Loan_Type", "Region")
    agg = _totals(src, dims).rollup(*dims).agg(F.bit_count(F.grouping_id()).cast("int").alias("level"), *_sums())
    return agg.select(
        *dims,
        "level",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.col("_cents").cast("double") / F.lit(100.0)).alias("exposure"),
        F.coalesce("_npa", F.lit(0)).cast("long").alias("npa_count"),
    )


def npa_history(kpis: DataFrame) -> DataFrame:
    """NPA ratio per bank and quarter, with the bank's peak quarters marked."""
    peak = F.max("NPA_Ratio_Pct").over(Window.partitionBy("Bank"))
    return kpis.select(
        "Bank",
        "Year",
        "Quarter",
        period_label(F.col("Year"), F.col("Quarter")).alias("Period"),
        "NPA_Ratio_Pct",
        (F.col("NPA_Ratio_Pct") == peak).alias("is_peak"),
    )


def performance_trend(kpis: DataFrame, fc: DataFrame) -> DataFrame:
    """Actual quarters of revenue, margin and cost-to-income, then the revenue forecast."""
    actual = kpis.select(
        "Bank",
        period_label(F.col("Year"), F.col("Quarter")).alias("Period"),
        F.lit("actual").alias("kind"),
        "Revenue_Bn",
        "Profit_Margin_Pct",
        "Cost_to_Income",
    )
    ahead = fc.where(F.col("Metric") == "Revenue_Bn").select(
        "Bank",
        "Period",
        F.lit("forecast").alias("kind"),
        F.col("Forecast_Value").alias("Revenue_Bn"),
    )
    return actual.unionByName(ahead, allowMissingColumns=True)
