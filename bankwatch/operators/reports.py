"""Report tables: formatted scorecard views with status colours.

Each report is a projection of a per-bank table (one row per bank), so they
are cheap at any scale; numbers are printed JVM-side with exact rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.formatting import fixed, grouped
from bankwatch.functions.rounding import round_even


def portfolio_kpis(scorecard: DataFrame) -> DataFrame:
    """Portfolio-wide unweighted means and counts of strong and weak banks."""
    rating = F.col("Overall_Rating")
    return scorecard.agg(
        F.avg("NPA_Ratio_Pct").alias("Avg_NPA_Ratio_Pct"),
        F.avg("Capital_Ratio_Pct").alias("Avg_Capital_Ratio_Pct"),
        F.avg("ROE_Pct").alias("Avg_ROE_Pct"),
        F.avg(F.col("Overall_Health_Score").cast("double")).alias("Avg_Health_Score"),
        F.count_if(rating == "Strong").cast("long").alias("Strong_Banks"),
        F.count_if(rating.isin("Weak", "Critical")).cast("long").alias("Weak_Banks"),
        F.count(F.lit(1)).cast("long").alias("Banks"),
    )


def rating_distribution(scorecard: DataFrame) -> DataFrame:
    """Banks per rating and their share of all scorecard banks."""
    counts = scorecard.groupBy("Overall_Rating").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # The window spans the grouped counts, one row per rating label, so the
    # single partition it needs holds at most a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def executive_summary(kpis: DataFrame) -> DataFrame:
    """Six portfolio measures against their benchmarks, with status and colour."""
    n = F.col("Banks").cast("string")
    strong = F.col("Strong_Banks")
    weak = F.col("Weak_Banks")

    def row(metric, value, benchmark, status):
        return F.struct(
            F.lit(metric).alias("metric"),
            value.alias("value"),
            benchmark.alias("benchmark"),
            status.alias("status"),
        )

    rows = F.array(
        row(
            "Average NPA Ratio",
            fixed(F.col("Avg_NPA_Ratio_Pct"), 2, "%"),
            F.lit("< 3.0%"),
            F.when(F.col("Avg_NPA_Ratio_Pct") >= 3, "Watch").otherwise("Healthy"),
        ),
        row(
            "Average Capital Ratio",
            fixed(F.col("Avg_Capital_Ratio_Pct"), 2, "%"),
            F.lit("≥ 10.5%"),
            F.when(F.col("Avg_Capital_Ratio_Pct") >= 10.5, "Adequate").otherwise("Below"),
        ),
        row(
            "Average ROE",
            fixed(F.col("Avg_ROE_Pct"), 2, "%"),
            F.lit("≥ 10.0%"),
            F.when(F.col("Avg_ROE_Pct") >= 10, "Adequate").otherwise("Below"),
        ),
        row(
            "Portfolio Health Score",
            fixed(F.col("Avg_Health_Score"), 1, "/100"),
            F.lit("≥ 70"),
            F.when(F.col("Avg_Health_Score") >= 70, "Strong").otherwise("Watch"),
        ),
        row(
            "Banks Rated Strong",
            F.concat(strong.cast("string"), F.lit(" of "), n),
            F.concat(F.lit("≥ 3 of "), n),
            F.when(strong >= 3, "Good").otherwise("Monitor"),
        ),
        row(
            "Banks Under Stress",
            F.concat(weak.cast("string"), F.lit(" of "), n),
            F.concat(F.lit("0 of "), n),
            F.when(weak > 0, "Elevated").otherwise("Clear"),
        ),
    )
    out = kpis.select(F.inline(rows))
    return out.withColumn("colour", rules.label_colour(F.col("status")))


def scorecard_table(scorecard: DataFrame) -> DataFrame:
    """Ten formatted scorecard columns per bank with four colours."""
    return scorecard.select(
        F.col("Bank").alias("Institution"),
        fixed(F.col("Revenue_Bn"), 2).alias("Revenue"),
        fixed(F.col("Profit_Margin_Pct"), 1, "%").alias("Profit_Margin"),
        fixed(F.col("NPA_Ratio_Pct"), 2, "%").alias("NPA_Ratio"),
        fixed(F.col("ROE_Pct"), 1, "%").alias("ROE"),
        fixed(F.col("Capital_Ratio_Pct"), 1, "%").alias("Capital_Ratio"),
        "NPA_Health",
        "Basel_Status",
        "Overall_Rating",
        F.col("Overall_Health_Score").cast("string").alias("Score"),
        rules.colour_below(F.col("NPA_Ratio_Pct"), 2, 4).alias("npa_colour"),
        rules.colour_at_least(F.col("ROE_Pct"), 12, 8).alias("roe_colour"),
        rules.colour_at_least(F.col("Capital_Ratio_Pct"), 15, 10).alias("capital_colour"),
        rules.label_colour(F.col("Overall_Rating")).alias("rating_colour"),
    )


def capital_adequacy_table(scorecard: DataFrame, minimum: float = 10.5) -> DataFrame:
    """Capital ratio against the regulatory minimum, with signed buffer and assessment."""
    c = F.col("Capital_Ratio_Pct")
    buffer = c - F.lit(float(minimum))
    return scorecard.select(
        F.col("Bank").alias("Institution"),
        fixed(c, 1, "%").alias("Capital_Ratio"),
        F.lit(f"{minimum}%").alias("Minimum"),
        fixed(buffer, 1, "%", sign=True).alias("Buffer"),
        "Basel_Status",
        rules.capital_assessment(c).alias("Assessment"),
        rules.colour_at_least(c, 15, 10).alias("capital_colour"),
        rules.colour_at_least(buffer, 4, 0).alias("buffer_colour"),
        rules.label_colour(F.col("Basel_Status")).alias("status_colour"),
    )


def asset_quality_table(scorecard: DataFrame, kpis: DataFrame) -> DataFrame:
    """NPA ratio, health and latest trend beside loan exposure and NPA loan count.

    ``scorecard`` carries the loan KPI ``NPA_Count``, so the loan book is aggregated once.
    """
    trend = kpis.groupBy("Bank").agg(F.max_by("NPA_Trend", "Date").alias("NPA_Trend"))
    return scorecard.join(trend, "Bank", "left").select(
        F.col("Bank").alias("Institution"),
        fixed(F.col("NPA_Ratio_Pct"), 2, "%").alias("NPA_Ratio"),
        "NPA_Health",
        "NPA_Trend",
        fixed(F.col("Total_Exposure_Mn"), 1).alias("Loan_Exposure"),
        F.col("NPA_Count").cast("string").alias("NPA_Loans"),
        "Portfolio_Health",
    )


def loan_portfolio_table(loan_kpis: DataFrame) -> DataFrame:
    """The loan KPI columns formatted, with colours for NPA rate and health."""
    return loan_kpis.select(
        F.col("Bank").alias("Institution"),
        F.format_number(F.col("Total_Loans"), 0).alias("Total_Loans"),
        fixed(F.col("Total_Exposure_Mn"), 1).alias("Exposure"),
        grouped(F.col("Avg_Loan_Size"), 0).alias("Avg_Loan_Size"),
        fixed(F.col("Avg_Interest_Rate"), 2, "%").alias("Avg_Rate"),
        F.col("NPA_Count").cast("string").alias("NPA_Count"),
        fixed(F.col("NPA_Rate_Pct"), 2, "%").alias("NPA_Rate"),
        "Portfolio_Health",
        rules.colour_below(F.col("NPA_Rate_Pct"), 2, 4).alias("rate_colour"),
        rules.label_colour(F.col("Portfolio_Health")).alias("health_colour"),
    )


def revenue_outlook_table(revenue: DataFrame) -> DataFrame:
    """One row per bank, one column per forecast period, and the bank's confidence.

    ``revenue`` holds one metric's Bank, Period, Forecast_Value and Confidence.
    Values are rounded to 2 places and printed with 2 decimals; the confidence
    is that of the bank's earliest forecast period. The period columns come
    from the data: the forecast horizon times the distinct last quarters.
    """
    conf = revenue.groupBy("Bank").agg(F.min_by("Confidence", "Period").alias("Confidence"))
    wide = (
        revenue.withColumn("_v", fixed(round_even(F.col("Forecast_Value"), 2), 2))
        .groupBy("Bank")
        .pivot("Period")
        .agg(F.first("_v"))
    )
    periods = [c for c in wide.columns if c != "Bank"]
    confidence = F.col("Confidence")
    colour = F.when(confidence == "High", "green").when(confidence == "Medium", "amber").otherwise("red")
    return wide.join(conf, "Bank").select(
        F.col("Bank").alias("Institution"),
        *[F.col(f"`{p}`") for p in periods],
        confidence.alias("Confidence"),
        colour.alias("confidence_colour"),
    )
