"""Composite health scorecard: latest snapshot, loan health, score and rating.

Aggregates come before the join: the snapshot and the loan KPIs are both one
row per bank, so the join moves one small row per bank rather than the loan
book, and adaptive execution broadcasts a side once its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions import rules

SNAPSHOT_COLUMNS = [
    "Revenue_Bn",
    "Net_Income_Bn",
    "Profit_Margin_Pct",
    "Cost_to_Income",
    "NPA_Ratio_Pct",
    "ROE_Pct",
    "Capital_Ratio_Pct",
    "NPA_Health",
    "Basel_Status",
    "Profitability_Rating",
]

SCORECARD_COLUMNS = [
    "Bank",
    *SNAPSHOT_COLUMNS,
    "NPA_Rate_Pct",
    "Portfolio_Health",
    "Total_Exposure_Mn",
    "Overall_Health_Score",
    "Overall_Rating",
]


# Headline columns of the printed scorecard.
BRIEF_COLUMNS = [
    "Bank",
    "Revenue_Bn",
    "Profit_Margin_Pct",
    "NPA_Ratio_Pct",
    "ROE_Pct",
    "Overall_Health_Score",
    "Overall_Rating",
]


def latest_snapshot(
    kpis: DataFrame,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    keys: Sequence[str] = ("Bank",),
    order: str = "Date",
) -> DataFrame:
    """Per key, each column's last non-null value by ``order``.

    Columns are taken independently, so one row may mix quarters when the
    latest quarter has a gap in some column.
    """
    return kpis.groupBy(*keys).agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in columns
        ]
    )


def score_banks(
    snapshot: DataFrame, loan_kpis: DataFrame, keys=("Bank",), more: Sequence[str] = ()
) -> DataFrame:
    """Join loan health onto the snapshot and add the score and rating; ``more`` names further loan KPIs to keep."""
    loans = loan_kpis.select("Bank", "NPA_Rate_Pct", "Portfolio_Health", "Total_Exposure_Mn", *more)
    joined = snapshot.join(loans, "Bank", "inner")
    score = rules.health_score(
        F.col("Profitability_Rating"),
        F.col("NPA_Health"),
        F.col("Basel_Status"),
        F.col("ROE_Pct"),
    )
    extra = [k for k in keys if k != "Bank"]
    return joined.withColumn("Overall_Health_Score", score).select(
        *extra,
        *SCORECARD_COLUMNS[:-1],
        rules.overall_rating(F.col("Overall_Health_Score")).alias("Overall_Rating"),
        *more,
    )


def bank_scorecard(kpis: DataFrame, loan_kpis: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One scored row per bank that has both financials and loans."""
    return score_banks(latest_snapshot(kpis), loan_kpis, more=more)


def rank_scorecard(scorecard: DataFrame) -> DataFrame:
    """Highest score first; ties by bank name."""
    return scorecard.orderBy(F.desc("Overall_Health_Score"), F.asc("Bank"))


def scorecard_brief(scorecard: DataFrame) -> DataFrame:
    """The headline columns of the scorecard, highest score first."""
    return rank_scorecard(scorecard.select(*BRIEF_COLUMNS))
