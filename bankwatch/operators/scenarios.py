"""Calendars, planning baselines and stress scenarios.

Scenario tables are parameter tables: every price record or statement is
evaluated under every scenario. Rather than pairing rows blindly, each
scenario is laid out as a calendar (one row per day or quarter over the span
of the data, generated with ``explode(sequence(...))``) and the data is
equi-joined to it on the date or quarter. Date ranges of shocks are likewise
exploded into days and summed per (scenario, day), so overlapping shocks add
up and an inverted range adds nothing. The calendars are small (scenarios x
days), so adaptive execution broadcasts them after measuring them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.calendar import index_quarter, index_year, is_weekday, quarter_index
from bankwatch.functions.rounding import nan_to_null, round_even
from bankwatch.operators.financials import profit_margin

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def business_day_spine(banks: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every Monday-to-Friday date in [start, end] for every bank; none if start is after end."""
    last = F.greatest(_date(start), _date(end))
    days = banks.select("Bank", F.explode(F.sequence(_date(start), last)).alias("Date"))
    return days.where(is_weekday(F.col("Date")) & (F.col("Date") <= _date(end)))


def quarter_end_spine(banks: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every quarter end in [start, end] for every bank, with its 0-based position i."""
    first = F.date_trunc("quarter", _date(start)).cast("date")
    starts = F.sequence(first, F.greatest(first, _date(end)), F.expr("INTERVAL 3 MONTHS"))
    spine = banks.select("Bank", F.posexplode(starts).alias("i", "_qs"))
    q_end = F.last_day(F.add_months(F.col("_qs"), 2))
    return (
        spine.withColumn("Date", q_end)
        .where((F.col("Date") >= _date(start)) & (F.col("Date") <= _date(end)))
        .select(
            "Bank",
            "Date",
            F.year("Date").alias("Year"),
            F.quarter("Date").alias("Quarter"),
            F.col("i").cast("int").alias("i"),
        )
    )


def growth_baseline(spine: DataFrame, plans: DataFrame) -> DataFrame:
    """Planned quarterly revenue: ``base * (1 + growth) ^ (i / 4)``; null without a growth rate."""
    joined = spine.join(plans.select("Bank", "Base_Revenue_Bn", "Growth"), "Bank", "inner")
    planned = F.col("Base_Revenue_Bn") * F.pow(F.lit(1.0) + F.col("Growth"), F.col("i") / F.lit(4.0))
    return joined.select("Bank", "Date", "Year", "Quarter", "i", planned.alias("Planned_Revenue_Bn"))


def _floor_at(x: Column, floor: float) -> Column:
    """``max(x, floor)`` that keeps a null null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < floor, F.lit(float(floor))).otherwise(x)


def derive_statement(baseline: DataFrame, plans: DataFrame) -> DataFrame:
    """Planned statement lines from planned revenue: cost, income, ratios and floors."""
    joined = baseline.join(
        plans.select("Bank", "Cost_Ratio", "Retention", "NPA_Base"), "Bank", "inner"
    )
    v = F.col("Planned_Revenue_Bn")
    cost = v * F.col("Cost_Ratio")
    income = (v - cost) * F.col("Retention")
    return joined.select(
        "Bank",
        "Date",
        "Year",
        "Quarter",
        round_even(_floor_at(v, 0.1), 3).alias("Revenue_Bn"),
        round_even(cost, 3).alias("Operating_Cost_Bn"),
        round_even(income, 3).alias("Net_Income_Bn"),
        round_even(F.col("Cost_Ratio") * F.lit(100.0), 2).alias("Cost_to_Income"),
        round_even(_floor_at(F.col("NPA_Base") * F.lit(100.0), 0.5), 3).alias("NPA_Ratio_Pct"),
    )


def daily_shocks(shocks: DataFrame) -> DataFrame:
    """Summed shock per (Scenario, Date) over the inclusive ranges; inverted ranges drop out."""
    valid = shocks.where(F.col("Start_Date") <= F.col("End_Date"))
    days = valid.select(
        "Scenario",
        F.explode(F.sequence("Start_Date", "End_Date")).alias("Date"),
        "Delta",
    )
    return days.groupBy("Scenario", "Date").agg(F.sum("Delta").alias("Shock"))


def scenario_days(shocks: DataFrame, dates: DataFrame) -> DataFrame:
    """Each scenario's summed shock for every day in the span of ``dates``, 0 where none.

    The span is one scalar subquery over the ``Date`` column of ``dates``.
    """
    span = dates.agg(F.struct(F.min("Date").alias("lo"), F.max("Date").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    scenarios = shocks.select("Scenario").distinct()
    calendar = scenarios.select("Scenario", F.explode(F.sequence(lo, hi)).alias("Date"))
    return calendar.join(daily_shocks(shocks), ["Scenario", "Date"], "left").select(
        "Scenario", "Date", F.coalesce(F.col("Shock"), F.lit(0.0)).alias("Shock")
    )


def apply_return_shocks(prices: DataFrame, shocks: DataFrame, span: DataFrame | None = None) -> DataFrame:
    """Every price record under every scenario, with the scenario's shocks added to its return.

    ``span`` is any frame whose ``Date`` column covers the prices (by default
    the prices); passing the raw feed's dates keeps the bound query to one
    column scan.
    """
    days = scenario_days(shocks, prices if span is None else span)
    out = prices.join(days, "Date", "inner")
    return out.select(
        "Scenario",
        "Bank",
        "Date",
        "Daily_Return",
        (F.col("Daily_Return") + F.col("Shock")).alias("Shocked_Return"),
    )


def scenario_quarters(stress: DataFrame, financials: DataFrame, span: DataFrame | None = None) -> DataFrame:
    """Each scenario's multipliers for every quarter in the span, 1 where none.

    The span is that of ``financials`` (its Year and Quarter), or of the
    ``Date`` column of ``span`` when given.
    """
    if span is None:
        source, idx = financials, quarter_index(F.col("Year"), F.col("Quarter"))
    else:
        source, idx = span, quarter_index(F.year("Date"), F.quarter("Date"))
    span = source.agg(F.struct(F.min(idx).alias("lo"), F.max(idx).alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    scenarios = stress.select("Scenario").distinct()
    cal = scenarios.select("Scenario", F.explode(F.sequence(lo, hi)).alias("_q")).select(
        "Scenario", index_year(F.col("_q")).alias("Year"), index_quarter(F.col("_q")).alias("Quarter")
    )
    mults = stress.select("Scenario", "Year", "Quarter", "Income_Mult", "NPA_Mult")
    return cal.join(mults, ["Scenario", "Year", "Quarter"], "left").select(
        "Scenario",
        "Year",
        "Quarter",
        F.coalesce(F.col("Income_Mult"), F.lit(1.0)).alias("Income_Mult"),
        F.coalesce(F.col("NPA_Mult"), F.lit(1.0)).alias("NPA_Mult"),
        F.col("Income_Mult").isNotNull().alias("_hit"),
    )


STRESSED_COLUMNS = [
    "Scenario",
    "Quarter",
    "Date",
    "Bank",
    "Revenue_Bn",
    "Operating_Cost_Bn",
    "Net_Income_Bn",
    "Cost_to_Income",
    "NPA_Ratio_Pct",
    "ROE_Pct",
    "Capital_Ratio_Pct",
    "Year",
    "Profit_Margin_Pct",
    "NPA_Health",
]


def apply_quarter_stress(financials: DataFrame, stress: DataFrame, span: DataFrame | None = None) -> DataFrame:
    """Every cleaned statement under every scenario, income and NPA scaled in its quarters.

    Margin and NPA health are recomputed by the cleaning rules; no clamping is
    applied again. Quarters a scenario does not name keep their values.
    ``span`` is any frame whose ``Date`` column covers the statements' dates;
    the raw filings' dates give the bounds from one column scan instead of
    choosing the latest filings a second time. The calendar is inner-joined
    to the statements, so a wider span yields the same rows.
    """
    quarters = scenario_quarters(stress, financials, span)
    joined = financials.join(quarters, ["Year", "Quarter"], "inner")
    hit = F.col("_hit")
    income = F.when(hit, F.col("Net_Income_Bn") * F.col("Income_Mult")).otherwise(F.col("Net_Income_Bn"))
    npa = F.when(hit, F.col("NPA_Ratio_Pct") * F.col("NPA_Mult")).otherwise(F.col("NPA_Ratio_Pct"))
    scaled = joined.withColumns({"Net_Income_Bn": income, "NPA_Ratio_Pct": npa})
    return scaled.withColumns(
        {
            "Profit_Margin_Pct": profit_margin(F.col("Net_Income_Bn"), F.col("Revenue_Bn")),
            "NPA_Health": rules.npa_health(F.col("NPA_Ratio_Pct")),
        }
    ).select(*STRESSED_COLUMNS)


def shocked_price_paths(prices: DataFrame, shocks: DataFrame, span: DataFrame | None = None) -> DataFrame:
    """Cleaned prices under every scenario: shocked return and the compounded shocked close.

    The path starts at the bank's first close and compounds (1 + shocked return)
    from the second row on, a null return counting as 0.
    """
    days = scenario_days(shocks, prices if span is None else span)
    joined = prices.join(days, "Date", "inner").withColumn(
        "Shocked_Return", F.col("Daily_Return") + F.col("Shock")
    )
    w = Window.partitionBy("Scenario", "Bank").orderBy("Date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    factor = F.when(first, F.col("Close")).otherwise(
        F.lit(1.0) + F.coalesce(F.col("Shocked_Return"), F.lit(0.0))
    )
    start = F.first("Close").over(running)
    return joined.withColumn(
        "Shocked_Close", F.when(start.isNotNull(), F.product(factor).over(running))
    )


PLANNED_MEASURES = ["Revenue_Bn", "Operating_Cost_Bn", "Net_Income_Bn"]


def plan_variance(planned: DataFrame, actual: DataFrame) -> DataFrame:
    """Planned and reported measures side by side, per bank and quarter, with the year to date.

    Every quarter of either side is there. The year to date counts the quarters
    whose planned and actual values are both known.
    """
    keys = ["Bank", "Year", "Quarter"]

    def measures(df: DataFrame, side: str) -> DataFrame:
        values = df.select(*keys, *[nan_to_null(F.col(m)).alias(m) for m in PLANNED_MEASURES])
        return values.unpivot(keys, PLANNED_MEASURES, "Measure", side)

    both = measures(planned, "Planned").join(measures(actual, "Actual"), [*keys, "Measure"], "full")
    plan, real = F.col("Planned"), F.col("Actual")
    known = plan.isNotNull() & real.isNotNull()
    to_date = Window.partitionBy("Bank", "Year", "Measure").orderBy("Quarter").rowsBetween(Window.unboundedPreceding, 0)
    plan_sum, real_sum = (F.sum(F.when(known, c)).over(to_date) for c in (plan, real))

    def percent(change: Column, base: Column) -> Column:
        return F.try_divide(change, F.abs(base)) * F.lit(100.0)

    return both.select(
        *keys,
        "Measure",
        plan,
        real,
        (real - plan).alias("Variance"),
        percent(real - plan, plan).alias("Variance_Pct"),
        percent(real_sum - plan_sum, plan_sum).alias("YTD_Variance_Pct"),
    )
