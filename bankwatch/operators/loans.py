"""Loan book: cleaning, KPIs per bank and per product, profiles and flags.

The loan book is the large, skewed table (one bank may hold a large share of
all rows). Everything here is a scan-filter-project or a grouped aggregate, so
Spark combines each group map-side before the shuffle and a hot bank never
lands whole on one task. Money is summed as exact integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.rounding import cents, nan_to_null, round_even, round_half_up
from bankwatch.operators.records import latest_record


def clean_loans(loans: DataFrame, rate_bounds: tuple[float, float] = (1.0, 25.0)) -> DataFrame:
    """Loans with a positive amount and a rate within bounds; band and issue parts.

    Rows pass unchanged (repeats and versions stay separate rows); a null or
    NaN amount or rate fails the filter.
    """
    lo, hi = rate_bounds
    amount = nan_to_null(F.col("Amount"))
    rate = nan_to_null(F.col("Interest_Rate"))
    kept = loans.where((amount > 0) & rate.between(lo, hi))
    return kept.withColumns(
        {
            "Amount_Band": rules.amount_band(F.col("Amount")),
            "Issue_Year": F.year("Issue_Date"),
            "Issue_Month": F.month("Issue_Date"),
        }
    )


def _exposure_cents():
    # A large book's total has more digits than a 64-bit integer holds.
    return F.sum(cents(F.col("Amount")).cast("decimal(20,0)"))


def _npa_mean():
    return F.avg(F.col("Is_NPA").cast("double"))


def loan_totals(loans: DataFrame, *keys: str) -> DataFrame:
    """Sums from which the loan KPIs of any coarser grouping follow."""
    return loans.groupBy(*keys).agg(
        F.count("Amount").alias("Total_Loans"),
        _exposure_cents().alias("_cents"),
        F.sum(cents(F.col("Interest_Rate"))).alias("_rate_cents"),
        F.count("Interest_Rate").alias("_n_rate"),
        F.sum("Is_NPA").alias("_npa"),
        F.count("Is_NPA").alias("_n_npa"),
    )


def loan_kpis(totals: DataFrame, *keys: str) -> DataFrame:
    """The loan KPIs of each row of ``loan_totals``."""
    npa_mean = F.try_divide(F.col("_npa").cast("double"), F.col("_n_npa"))
    rate = round_even(npa_mean * F.lit(100.0), 2)
    return totals.select(
        *keys,
        F.col("Total_Loans").cast("long").alias("Total_Loans"),
        round_even(F.col("_cents").cast("double") / F.lit(1e8), 2).alias(
            "Total_Exposure_Mn"
        ),
        round_even(
            F.try_divide(F.col("_cents").cast("double"), F.col("Total_Loans")) / F.lit(100.0),
            0,
        ).alias("Avg_Loan_Size"),
        round_even(
            F.try_divide(F.col("_rate_cents").cast("double"), F.col("_n_rate")) / F.lit(100.0),
            2,
        ).alias("Avg_Interest_Rate"),
        F.coalesce(F.col("_npa"), F.lit(0)).alias("NPA_Count"),
        rate.alias("NPA_Rate_Pct"),
        rules.portfolio_health(rate).alias("Portfolio_Health"),
    )


def kpi_loan_summary(loans: DataFrame) -> DataFrame:
    """Per bank: count, exposure (millions), mean size and rate, NPA count and rate."""
    return loan_kpis(loan_totals(loans, "Bank"), "Bank")


def kpi_loan_by_type(loans: DataFrame) -> DataFrame:
    """Per bank and loan type: count, exposure, NPA rate and mean rate."""
    agg = loans.groupBy("Bank", "Loan_Type").agg(
        F.count("Amount").alias("Count"),
        _exposure_cents().alias("_cents"),
        _npa_mean().alias("_npa_mean"),
        F.sum(cents(F.col("Interest_Rate"))).alias("_rate_cents"),
        F.count("Interest_Rate").alias("_n_rate"),
    )
    return agg.select(
        "Bank",
        "Loan_Type",
        F.col("Count").cast("long").alias("Count"),
        round_even(F.col("_cents").cast("double") / F.lit(1e8), 2).alias("Exposure_Mn"),
        round_even(F.col("_npa_mean") * F.lit(100.0), 2).alias("NPA_Rate_Pct"),
        round_even(
            F.try_divide(F.col("_rate_cents").cast("double"), F.col("_n_rate")) / F.lit(100.0),
            2,
        ).alias("Avg_Rate"),
    )


def loan_summary(loans: DataFrame) -> DataFrame:
    """Profile per bank; fractional figures rounded halves away from zero."""
    agg = loans.groupBy("Bank").agg(
        F.count(F.lit(1)).alias("total_loans"),
        _exposure_cents().alias("_cents"),
        F.sum(cents(F.col("Interest_Rate"))).alias("_rate_cents"),
        F.count("Interest_Rate").alias("_n_rate"),
        _npa_mean().alias("_npa_mean"),
        F.sum("Is_NPA").alias("_npa"),
    )
    return agg.select(
        "Bank",
        F.col("total_loans").cast("long").alias("total_loans"),
        round_half_up(F.col("_cents").cast("double") / F.lit(1e8), 2).alias(
            "total_exposure_Mn"
        ),
        round_half_up(
            F.try_divide(F.col("_rate_cents").cast("double"), F.col("_n_rate")) / F.lit(100.0),
            2,
        ).alias("avg_rate"),
        round_half_up(F.col("_npa_mean") * F.lit(100.0), 2).alias("npa_pct"),
        F.coalesce(F.col("_npa"), F.lit(0)).cast("long").alias("npa_count"),
    )


def loan_type_breakdown(loans: DataFrame) -> DataFrame:
    """Count, exposure and NPA rate per loan type over all banks."""
    agg = loans.groupBy("Loan_Type").agg(
        F.count(F.lit(1)).alias("count"),
        _exposure_cents().alias("_cents"),
        _npa_mean().alias("_npa_mean"),
    )
    return agg.select(
        "Loan_Type",
        F.col("count").cast("long").alias("count"),
        round_half_up(F.col("_cents").cast("double") / F.lit(1e8), 2).alias("exposure_Mn"),
        round_half_up(F.col("_npa_mean") * F.lit(100.0), 2).alias("npa_rate_pct"),
    )


def npa_flag_check(loans: DataFrame) -> DataFrame:
    """Derived non-performing flag beside the supplied one, and whether they agree."""
    derived = rules.npa_flag(F.col("Status"))
    return loans.select(
        "Loan_Id",
        "Updated_At",
        "Status",
        "Is_NPA",
        derived.alias("Derived_NPA"),
        (F.col("Is_NPA") == derived).alias("Agrees"),
    )


def current_loans(loans: DataFrame) -> DataFrame:
    """One row per Loan_Id: its version with the latest Updated_At."""
    return latest_record(loans, ["Loan_Id"], "Updated_At")


def loan_size_percentiles(
    loans: DataFrame, percentages=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate Amount percentiles per bank and loan type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side and merged after the shuffle, so a group of any size costs a
    bounded buffer; each result is an actual amount of the group with a rank
    error of at most ``n / accuracy``.
    """
    pcts = F.percentile_approx(F.col("Amount"), list(percentages), accuracy)
    agg = loans.groupBy("Bank", "Loan_Type").agg(
        F.count(F.lit(1)).alias("n"), pcts.alias("_p")
    )
    names = [f"P{round(p * 100)}" for p in percentages]
    return agg.select(
        "Bank",
        "Loan_Type",
        F.col("n").cast("long").alias("n"),
        *[F.col("_p")[i].alias(name) for i, name in enumerate(names)],
    )
