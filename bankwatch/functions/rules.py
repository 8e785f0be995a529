"""Classification and scoring rules as native Column expressions.

Every rule is a ``when`` chain evaluated in order; the first matching branch
wins and a null input falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that make a loan non-performing.
NPA_STATUSES = ("90+ DPD", "Written Off")

# Label colours used by the report tables.
GREEN_LABELS = ("Strong", "Healthy", "Well Capitalised", "Improving")
BLUE_LABELS = ("Stable",)
AMBER_LABELS = ("Watch", "Adequately Capitalised")
RED_LABELS = ("Weak", "Stressed", "Under Pressure", "Worsening", "Critical")


def risk_flag(volatility: Column) -> Column:
    """Volatility above 0.30 is High, above 0.15 Medium, otherwise Low."""
    return (
        F.when(volatility > 0.30, "High")
        .when(volatility > 0.15, "Medium")
        .otherwise("Low")
    )


def npa_health(npa_ratio: Column) -> Column:
    """NPA ratio below 2.5 is Healthy, below 4.0 Watch, otherwise Stressed."""
    return (
        F.when(npa_ratio < 2.5, "Healthy")
        .when(npa_ratio < 4.0, "Watch")
        .otherwise("Stressed")
    )


def profitability_rating(margin: Column) -> Column:
    return (
        F.when(margin > 25, "Excellent")
        .when(margin > 15, "Good")
        .when(margin > 8, "Fair")
        .otherwise("Poor")
    )


def npa_trend(change: Column) -> Column:
    return (
        F.when(change < -0.05, "Improving")
        .when(change > 0.05, "Worsening")
        .otherwise("Stable")
    )


def basel_status(capital_ratio: Column) -> Column:
    return (
        F.when(capital_ratio >= 15, "Well Capitalised")
        .when(capital_ratio >= 10, "Adequately Capitalised")
        .otherwise("Under Pressure")
    )


def portfolio_health(npa_rate: Column) -> Column:
    return (
        F.when(npa_rate < 1.5, "Healthy")
        .when(npa_rate < 3.0, "Watch")
        .otherwise("Stressed")
    )


def health_score(
    profitability: Column, npa_health_label: Column, basel: Column, roe: Column
) -> Column:
    """Composite score of four parts, 16 to 100."""
    p = (
        F.when(profitability == "Excellent", 25)
        .when(profitability == "Good", 18)
        .when(profitability == "Fair", 10)
        .otherwise(3)
    )
    n = (
        F.when(npa_health_label == "Healthy", 25)
        .when(npa_health_label == "Watch", 15)
        .otherwise(5)
    )
    b = (
        F.when(basel == "Well Capitalised", 25)
        .when(basel == "Adequately Capitalised", 15)
        .otherwise(5)
    )
    r = F.when(roe > 12, 25).when(roe > 9, 18).when(roe > 6, 10).otherwise(3)
    return (p + n + b + r).cast("int")


def overall_rating(score: Column) -> Column:
    return (
        F.when(score >= 80, "Strong")
        .when(score >= 60, "Stable")
        .when(score >= 40, "Weak")
        .otherwise("Critical")
    )


def forecast_confidence(mape: Column) -> Column:
    return F.when(mape < 5, "High").when(mape < 10, "Medium").otherwise("Low")


def npa_flag(status: Column) -> Column:
    """1 when the status is exactly one of the non-performing statuses, else 0."""
    return F.when(status.isin(*NPA_STATUSES), 1).otherwise(0).cast("int")


def label_colour(label: Column) -> Column:
    """Report colour of a status label; unknown labels are grey."""
    return (
        F.when(label.isin(*GREEN_LABELS), "green")
        .when(label.isin(*BLUE_LABELS), "blue")
        .when(label.isin(*AMBER_LABELS), "amber")
        .when(label.isin(*RED_LABELS), "red")
        .otherwise("grey")
    )


def colour_below(value: Column, green_below: float, amber_below: float) -> Column:
    """Green under the first bound, amber under the second, else red."""
    return (
        F.when(value < green_below, "green")
        .when(value < amber_below, "amber")
        .otherwise("red")
    )


def colour_at_least(value: Column, green_from: float, amber_from: float) -> Column:
    """Green from the first bound, amber from the second, else red."""
    return (
        F.when(value >= green_from, "green")
        .when(value >= amber_from, "amber")
        .otherwise("red")
    )


def capital_assessment(capital_ratio: Column) -> Column:
    return (
        F.when(capital_ratio >= 15, "Well above minimum — strong capital position")
        .when(capital_ratio >= 12, "Above minimum — adequate buffer maintained")
        .otherwise("Meets minimum — limited buffer, monitor closely")
    )


def amount_band(amount: Column) -> Column:
    """Right-closed loan size bands; null at or below zero."""
    return (
        F.when(amount <= 0, F.lit(None).cast("string"))
        .when(amount <= 10_000, "<10K")
        .when(amount <= 50_000, "10-50K")
        .when(amount <= 200_000, "50-200K")
        .when(amount <= 500_000, "200-500K")
        .when(amount.isNotNull(), "500K+")
    )
