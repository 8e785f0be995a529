"""Data-quality views of the raw feeds: delivery problems, hidden breaches
and statements that contradict themselves.

Each view is a chain of grouped aggregates, so repeated deliveries of one
record collapse map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.calendar import index_quarter, index_year
from bankwatch.functions.rounding import nan_to_null, round_even
from bankwatch.operators.financials import latest_filings
from bankwatch.operators.records import latest_record
from bankwatch.schemas import STATEMENT_MEASURES


def price_feed_quality(prices: DataFrame) -> DataFrame:
    """Per bank: records delivered, trading days, exact repeats, corrected days and late records.

    A repeat is a record delivered again identical in every column; a corrected
    day is a (Bank, Date) with more than one distinct record; a late record is
    one received after the calendar day following its trading date, days
    counted in UTC whatever the session's time zone.
    """
    cols = prices.columns
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds("Received_At") / 86400).cast("int"))
    late = received_day > F.date_add(F.col("Date"), 1)
    distinct_records = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct_records.groupBy("Bank", "Date").agg(
        F.sum("_copies").alias("_records"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.when(late, F.col("_copies")).otherwise(F.lit(0))).alias("_late"),
    )
    return per_day.groupBy("Bank").agg(
        F.sum("_records").cast("long").alias("Records"),
        F.count(F.lit(1)).cast("long").alias("Days"),
        (F.sum("_records") - F.sum("_versions")).cast("long").alias("Repeats"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("Corrected_Days"),
        F.sum("_late").cast("long").alias("Late_Records"),
    )


def capital_breaches(statements: DataFrame, minimum: float = 10.5) -> DataFrame:
    """Latest filings whose reported capital ratio is below the regulatory minimum.

    Uses the ratio as filed, before the cleaning clamp, so ratios under the
    clamp floor still show their true shortfall. Missing or NaN ratios are not
    breaches.
    """
    latest = latest_filings(statements)
    ratio = nan_to_null(F.col("Capital_Ratio_Pct"))
    idx = F.year("Date") * 4 + F.quarter("Date") - 1
    return latest.where(ratio < minimum).select(
        "Bank",
        index_year(idx).alias("Year"),
        index_quarter(idx).alias("Quarter"),
        F.col("Capital_Ratio_Pct"),
        round_even(F.lit(float(minimum)) - F.col("Capital_Ratio_Pct"), 2).alias("Shortfall_Pct"),
    )


def statement_consistency(statements: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Latest filings whose Cost_to_Income disagrees with Operating_Cost_Bn / Revenue_Bn.

    The implied ratio is ``Operating_Cost_Bn / Revenue_Bn * 100``; a filing is
    listed when it differs from the stated Cost_to_Income by more than
    ``tolerance`` percentage points (the default leaves room for the stated
    figures' own rounding). Filings missing any of the three figures, or with
    zero revenue, cannot be checked and are not listed. Implied ratio and gap
    are shown rounded to 2 places; the test uses the unrounded gap.
    """
    latest = latest_filings(statements)
    revenue = nan_to_null(F.col("Revenue_Bn"))
    cost = nan_to_null(F.col("Operating_Cost_Bn"))
    stated = nan_to_null(F.col("Cost_to_Income"))
    implied = F.try_divide(cost, revenue) * F.lit(100.0)
    gap = stated - implied
    checked = latest.withColumns({"_implied": implied, "_gap": gap})
    return checked.where(F.abs(F.col("_gap")) > F.lit(float(tolerance))).select(
        "Bank",
        "Quarter",
        "Date",
        "Revenue_Bn",
        "Operating_Cost_Bn",
        "Cost_to_Income",
        round_even(F.col("_implied"), 2).alias("Implied_Cost_to_Income"),
        round_even(F.col("_gap"), 2).alias("Gap_Pct_Points"),
    )


def rejected_records(prices: DataFrame, statements: DataFrame, loans: DataFrame, rate_bounds=(1.0, 25.0)) -> DataFrame:
    """The records that cleaning drops as invalid: one row for each column at fault.

    Prices and filings that a later record of the same key replaces are not
    considered; every row of the loan book is.
    """

    def rejects(df: DataFrame, source: str, date: str, version: str, faults: dict) -> DataFrame:
        loan = F.col("Loan_Id") if "Loan_Id" in df.columns else F.lit(None)
        found = [
            F.when(fault, F.struct(F.lit(c).alias("Bad_Column"), F.col(c).cast("double").alias("Value")))
            for c, fault in faults.items()
        ]
        return df.select(
            F.lit(source).alias("Source"),
            "Bank",
            loan.cast("long").alias("Loan_Id"),
            F.col(date).alias("Record_Date"),
            F.col(version).alias("Version_At"),
            F.inline(F.array_compact(F.array(*found))),
        )

    missing = lambda c: F.col(c).isNull() | F.isnan(c)
    outside = missing("Interest_Rate") | ~F.col("Interest_Rate").between(*rate_bounds)
    parts = [
        rejects(
            latest_record(prices, ["Bank", "Date"], "Received_At"), "share_prices", "Date", "Received_At",
            {"Close": missing("Close") | (F.col("Close") <= 0), "Volume": F.col("Volume").isNull()},
        ),
        rejects(
            latest_filings(statements), "quarterly_statements", "Date", "Filed_At",
            {m: missing(m) for m in STATEMENT_MEASURES},
        ),
        rejects(
            loans, "loan_book", "Issue_Date", "Updated_At",
            {"Amount": missing("Amount") | (F.col("Amount") <= 0), "Interest_Rate": outside},
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
