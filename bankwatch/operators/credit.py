"""Credit risk of the loan book: expected losses, movements between repayment statuses, stressed KPIs.

Loans and assessments are the large tables. Both are reduced to one row per loan
before they meet, and every figure per bank is a grouped aggregate, so a bank that
holds a large share of all loans is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.rounding import cents, nan_to_null
from bankwatch.operators.loans import clean_loans, loan_kpis, loan_totals
from bankwatch.operators.records import latest_record

STATUSES = ["Current", "30-day DPD", "60-day DPD", "90+ DPD", "Written Off"]


def expected_loss() -> Column:
    """Expected credit loss of an assessed loan; null if its stage or a value it needs is missing."""
    exposure, lgd, year, life = (nan_to_null(F.col(c)) for c in ("Exposure", "LGD", "PD_12M", "PD_Lifetime"))
    return (
        F.when(F.col("Stage") == 1, exposure * year * lgd)
        .when(F.col("Stage") == 2, exposure * life * lgd)
        .when(F.col("Stage") == 3, exposure * lgd)
    )


def loss_allowance(loans: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per bank and impairment stage: loans, exposure, allowance (both in millions) and coverage.

    Every current loan counts once, with its latest assessment. Loans without a
    usable one form the bank's row with a null stage.
    """
    book = latest_record(loans.select("Loan_Id", "Bank", "Updated_At"), ["Loan_Id"], "Updated_At")
    latest = latest_record(assessments, ["Loan_Id"], "Assessed_On").withColumn("_loss", expected_loss())
    assessed = F.col("_loss").isNotNull()
    rated = book.join(latest, "Loan_Id", "left").select(
        "Bank",
        F.when(assessed, F.col("Stage")).alias("Stage"),
        F.when(assessed, F.col("Exposure")).alias("_exposure"),
        "_loss",
    )
    totals = rated.groupBy("Bank", "Stage").agg(
        F.count(F.lit(1)).alias("Loans"),
        (F.sum(cents(F.col("_exposure")).cast("decimal(20,0)")).cast("double") / F.lit(1e8)).alias("Exposure_Mn"),
        (F.sum("_loss") / F.lit(1e6)).alias("Allowance_Mn"),
    )
    coverage = F.try_divide("Allowance_Mn", "Exposure_Mn") * F.lit(100.0)
    return totals.withColumn("Coverage_Pct", coverage)


def repayment_status(status: Column) -> Column:
    """The status in its usual spelling, whatever its letter case and outer spaces; else 'Unknown'."""
    plain = F.lower(F.trim(status))
    found = F.coalesce(*[F.when(plain == s.lower(), F.lit(s)) for s in STATUSES])
    return F.coalesce(found, F.lit("Unknown"))


def status_migration(loans: DataFrame) -> DataFrame:
    """Per bank: how many loans, and how much money, moved from each repayment status to each other one.

    A move leads from one version of a loan to the next. The bank and the amount are the later version's.
    """
    # Copies collapse before the versions of a loan come together.
    versions = loans.select("Loan_Id", "Updated_At", "Bank", "Status", "Amount").dropDuplicates(["Loan_Id", "Updated_At"])
    order = Window.partitionBy("Loan_Id").orderBy("Updated_At")
    status = repayment_status(F.col("Status"))
    amount = nan_to_null(F.col("Amount"))
    moves = versions.select(
        "Bank",
        F.lag(status).over(order).alias("From_Status"),
        status.alias("To_Status"),
        cents(F.when(amount > 0, amount)).cast("decimal(20,0)").alias("_cents"),
    ).where("From_Status IS NOT NULL")
    table = moves.groupBy("Bank", "From_Status", "To_Status").agg(
        F.count(F.lit(1)).alias("Transitions"), F.sum("_cents").cast("double").alias("_cents")
    )
    leaving = F.sum("Transitions").over(Window.partitionBy("Bank", "From_Status"))
    return table.select(
        "Bank",
        "From_Status",
        "To_Status",
        "Transitions",
        (F.col("Transitions") / leaving * F.lit(100.0)).alias("Share_Pct"),
        (F.coalesce("_cents", F.lit(0.0)) / F.lit(1e8)).alias("Amount_Mn"),
    )


def stressed_loan_kpis(loans: DataFrame, stress: DataFrame) -> DataFrame:
    """Loan KPIs of every bank under every scenario of ``stress``.

    A scenario multiplies the non-performing flags of a loan type and region.
    Loans are totalled by bank, type and region once, and scenarios change
    those totals: no loan is multiplied.
    """
    segments = loan_totals(loans, "Bank", "Loan_Type", "Region")
    change = segments.join(stress, ["Loan_Type", "Region"]).groupBy("Scenario", "Bank").agg(
        F.sum(F.col("_npa") * (F.col("NPA_Mult") - 1.0)).alias("_change")
    )
    names = ["Total_Loans", "_cents", "_rate_cents", "_n_rate", "_npa", "_n_npa"]
    scenarios = stress.agg(F.collect_set("Scenario").alias("all")).scalar()
    banks = segments.groupBy("Bank").agg(*[F.sum(n).alias(n) for n in names]).withColumn("Scenario", F.explode(scenarios))
    stressed = banks.join(change, ["Scenario", "Bank"], "left")
    flags = F.col("_npa").cast("double") + F.coalesce("_change", F.lit(0.0))
    return loan_kpis(stressed.withColumn("_npa", flags), "Scenario", "Bank")


def allowance_movement(loans: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per bank and month: how the allowance moved from its opening to its closing value, in millions.

    Each assessment of a loan replaces the one before. A loan's first one is new; later
    ones are transfers if the impairment stage changed, else remeasurements. An
    assessment without a usable loss has no stage and a loss of 0.
    """
    book = latest_record(loans.select("Loan_Id", "Bank", "Updated_At"), ["Loan_Id"], "Updated_At")
    loss = expected_loss()
    # Copies collapse before the assessments of a loan come together.
    usable = assessments.dropDuplicates(["Loan_Id", "Assessed_On"]).select(
        "Loan_Id",
        "Assessed_On",
        F.when(loss.isNotNull(), F.col("Stage")).alias("_stage"),
        F.coalesce(loss, F.lit(0.0)).alias("_loss"),
    )
    order = Window.partitionBy("Loan_Id").orderBy("Assessed_On")
    moves = usable.select(
        "Loan_Id",
        F.trunc("Assessed_On", "month").alias("Month"),
        (F.col("_loss") - F.coalesce(F.lag("_loss").over(order), F.lit(0.0))).alias("_change"),
        F.when(F.row_number().over(order) == 1, "New_Mn")
        .when(F.lag("_stage").over(order).eqNullSafe(F.col("_stage")), "Remeasured_Mn")
        .otherwise("Transfer_Mn")
        .alias("_kind"),
    )
    kinds = ["New_Mn", "Transfer_Mn", "Remeasured_Mn"]
    months = moves.join(book, "Loan_Id").groupBy("Bank", "Month").agg(
        *[(F.coalesce(F.sum(F.when(F.col("_kind") == k, F.col("_change"))), F.lit(0.0)) / F.lit(1e6)).alias(k) for k in kinds]
    )
    bank = Window.partitionBy("Bank").orderBy("Month")
    closing = F.sum(sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))).over(bank.rowsBetween(Window.unboundedPreceding, 0))
    closed = months.withColumn("Closing_Mn", closing)
    opening = F.coalesce(F.lag("Closing_Mn").over(bank), F.lit(0.0))
    return closed.select("Bank", "Month", opening.alias("Opening_Mn"), *kinds, "Closing_Mn")


def maturity_ladder(loans: DataFrame) -> DataFrame:
    """Per bank and calendar year: instalments that fall due, with their principal and interest in millions.

    Loans are repaid in equal monthly instalments from the month after their issue.
    Loans of a bank with the same issue month, tenor and rate are first added up, and a
    year's instalments follow from one formula, so no loan is spread over its months.
    """
    current = clean_loans(latest_record(loans, ["Loan_Id"], "Updated_At")).where("Issue_Date IS NOT NULL AND Tenor_Years > 0")
    terms = current.groupBy(
        "Bank",
        (F.col("Issue_Year") * 12 + F.col("Issue_Month") - 1).cast("long").alias("issued"),
        (F.col("Tenor_Years").cast("long") * 12).alias("n"),
        (F.col("Interest_Rate") / F.lit(1200.0)).alias("rate"),
    ).agg(F.sum("Amount").alias("owed"), F.count(F.lit(1)).alias("loans"))
    # Instalment k falls due in month issued + k, with months counted from year 0.
    years = F.sequence(F.expr("(issued + 1) div 12"), F.expr("(issued + n) div 12"))
    rungs = terms.withColumn("Year", F.explode(years)).withColumns(
        {
            "done": F.greatest(F.lit(0), F.expr("12 * Year - 1 - issued")),
            "due": F.least(F.col("n"), F.expr("12 * Year + 11 - issued")),
        }
    )
    growth = F.log1p("rate")
    # Share of the debt that instalments done + 1 to due repay. Negative exponents cannot overflow.
    whole = -F.expm1(-F.col("n") * growth)
    share = F.exp((F.col("due") - F.col("n")) * growth) * -F.expm1((F.col("done") - F.col("due")) * growth) / whole
    paid = F.col("owed") * F.col("rate") / whole * (F.col("due") - F.col("done"))
    return (
        rungs.select("Bank", F.col("Year").cast("int").alias("Year"), ((F.col("due") - F.col("done")) * F.col("loans")).alias("_n"),
                     (F.col("owed") * share).alias("_principal"), paid.alias("_paid"))
        .groupBy("Bank", "Year")
        .agg(
            F.sum("_n").alias("Instalments"),
            (F.sum("_principal") / F.lit(1e6)).alias("Principal_Mn"),
            (F.sum(F.col("_paid") - F.col("_principal")) / F.lit(1e6)).alias("Interest_Mn"),
        )
    )
