"""Jobs over the loan book: cleaned loans, loan KPIs, profiles, flag checks,
size percentiles and the current loan book.

The ``*_SQL`` constants state the same results in plain SQL over the raw
``loan_book`` table, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import loans as ln
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore.default(spark)


def clean_loans_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned loan table, not stored."""
    return ln.clean_loans(raw.loan_book(spark, data_dir))


def clean_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``loan_portfolio`` (and a CSV copy) from the raw loan book."""
    return _store(spark, store).save(clean_loans_frame(spark, data_dir), "loan_portfolio", csv=True)


def kpi_loan_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-book KPIs per bank over the cleaned loans, not stored."""
    return ln.kpi_loan_summary(clean_loans_frame(spark, data_dir))


def kpi_loan_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``kpi_loan_summary`` (and a CSV copy)."""
    return _store(spark, store).save(
        kpi_loan_summary_frame(spark, data_dir), "kpi_loan_summary", csv=True
    )


def kpi_loan_by_type(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``kpi_loan_by_type``."""
    return _store(spark, store).save(
        ln.kpi_loan_by_type(clean_loans_frame(spark, data_dir)), "kpi_loan_by_type"
    )


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned loans per bank: count, exposure, mean rate, NPA share and count."""
    return ln.loan_summary(clean_loans_frame(spark, data_dir)).orderBy("Bank")


def loan_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count, exposure and NPA rate per loan type across all banks, largest exposure first."""
    return ln.loan_type_breakdown(clean_loans_frame(spark, data_dir)).orderBy(
        F.desc("exposure_Mn"), "Loan_Type"
    )


def npa_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NPA flag derived from each loan's status beside the flag the source supplied."""
    return ln.npa_flag_check(raw.loan_book(spark, data_dir))


def approx_loan_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amount per bank and loan type."""
    return ln.loan_size_percentiles(clean_loans_frame(spark, data_dir))


# The cleaned loans in SQL over the raw ``loan_book``.
CLEAN_LOANS_SQL = """
SELECT *,
  CASE WHEN Amount <= 0 THEN NULL WHEN Amount <= 10000 THEN '<10K' WHEN Amount <= 50000 THEN '10-50K'
       WHEN Amount <= 200000 THEN '50-200K' WHEN Amount <= 500000 THEN '200-500K' ELSE '500K+' END AS Amount_Band,
  CAST(year(Issue_Date) AS INTEGER) AS Issue_Year,
  CAST(month(Issue_Date) AS INTEGER) AS Issue_Month
FROM loan_book
WHERE (isfinite(Amount) OR isinf(Amount)) AND (isfinite(Interest_Rate) OR isinf(Interest_Rate))
  AND Amount > 0 AND Interest_Rate BETWEEN 1 AND 25
"""

_CENTS = "CAST(round({c} * 100) AS BIGINT)"

# Loan KPIs per bank.
KPI_LOAN_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LOANS_SQL}), a AS (
  SELECT Bank, count(Amount) AS Total_Loans,
    sum({_CENTS.format(c='Amount')}) AS cents,
    sum({_CENTS.format(c='Interest_Rate')}) AS rate_cents, count(Interest_Rate) AS n_rate,
    sum(Is_NPA) AS npa, avg(CAST(Is_NPA AS DOUBLE)) AS npa_mean
  FROM c GROUP BY Bank
), r AS (
  SELECT *, round_even(npa_mean * 100 * 100, 0) / 100 + 0.0 AS NPA_Rate_Pct FROM a
)
SELECT Bank, CAST(Total_Loans AS BIGINT) AS Total_Loans,
  round_even(CAST(cents AS DOUBLE) / 1e8 * 100, 0) / 100 + 0.0 AS Total_Exposure_Mn,
  round_even(CAST(cents AS DOUBLE) / Total_Loans / 100, 0) + 0.0 AS Avg_Loan_Size,
  round_even(CAST(rate_cents AS DOUBLE) / n_rate / 100 * 100, 0) / 100 + 0.0 AS Avg_Interest_Rate,
  CAST(coalesce(npa, 0) AS BIGINT) AS NPA_Count,
  NPA_Rate_Pct,
  CASE WHEN NPA_Rate_Pct < 1.5 THEN 'Healthy' WHEN NPA_Rate_Pct < 3.0 THEN 'Watch' ELSE 'Stressed' END
    AS Portfolio_Health
FROM r
"""

# Loan KPIs per bank and loan type.
KPI_LOAN_BY_TYPE_SQL = f"""
WITH c AS ({CLEAN_LOANS_SQL})
SELECT Bank, Loan_Type, CAST(count(Amount) AS BIGINT) AS Count,
  round_even(CAST(sum({_CENTS.format(c='Amount')}) AS DOUBLE) / 1e8 * 100, 0) / 100 + 0.0 AS Exposure_Mn,
  round_even(avg(CAST(Is_NPA AS DOUBLE)) * 100 * 100, 0) / 100 + 0.0 AS NPA_Rate_Pct,
  round_even(CAST(sum({_CENTS.format(c='Interest_Rate')}) AS DOUBLE) / count(Interest_Rate) / 100 * 100, 0)
    / 100 + 0.0 AS Avg_Rate
FROM c GROUP BY Bank, Loan_Type
"""

# Loan profile per bank, halves rounded away from zero.
LOAN_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LOANS_SQL})
SELECT Bank, CAST(count(*) AS BIGINT) AS total_loans,
  round(CAST(sum({_CENTS.format(c='Amount')}) AS DOUBLE) / 1e8 * 100) / 100 + 0.0 AS total_exposure_Mn,
  round(CAST(sum({_CENTS.format(c='Interest_Rate')}) AS DOUBLE) / count(Interest_Rate) / 100 * 100) / 100 + 0.0
    AS avg_rate,
  round(avg(CAST(Is_NPA AS DOUBLE)) * 100 * 100) / 100 + 0.0 AS npa_pct,
  CAST(coalesce(sum(Is_NPA), 0) AS BIGINT) AS npa_count
FROM c GROUP BY Bank ORDER BY Bank
"""

# Loan count, exposure and NPA rate per loan type.
LOAN_TYPE_BREAKDOWN_SQL = f"""
WITH c AS ({CLEAN_LOANS_SQL})
SELECT Loan_Type, CAST(count(*) AS BIGINT) AS count,
  round(CAST(sum({_CENTS.format(c='Amount')}) AS DOUBLE) / 1e8 * 100) / 100 + 0.0 AS exposure_Mn,
  round(avg(CAST(Is_NPA AS DOUBLE)) * 100 * 100) / 100 + 0.0 AS npa_rate_pct
FROM c GROUP BY Loan_Type ORDER BY exposure_Mn DESC, Loan_Type
"""

# Derived NPA flag against the supplied one.
NPA_FLAG_SQL = """
SELECT Loan_Id, Updated_At, Status, Is_NPA,
  CAST(CASE WHEN Status IN ('90+ DPD', 'Written Off') THEN 1 ELSE 0 END AS INTEGER) AS Derived_NPA,
  Is_NPA = CASE WHEN Status IN ('90+ DPD', 'Written Off') THEN 1 ELSE 0 END AS Agrees
FROM loan_book
"""
