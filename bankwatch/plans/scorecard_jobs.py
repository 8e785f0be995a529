"""Scorecard jobs: the composite health scorecard and the tables built on it.

``bank_scorecard`` runs the cleaning and KPI steps from the raw statements and
loan book and stores the scored table; the dashboard cards, the rating
distribution and the report tables read the scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import reports
from bankwatch.operators import scorecard as sc
from bankwatch.plans import financial_jobs, loan_jobs
from bankwatch.sources.store import TableStore


def bank_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composite health scorecard, not stored."""
    kpis = financial_jobs.kpi_financials_frame(spark, data_dir)
    loans = loan_jobs.kpi_loan_summary_frame(spark, data_dir)
    return sc.bank_scorecard(kpis, loans)


def bank_scorecard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``bank_scorecard`` (and a CSV copy); rows ranked by score."""
    store = store or TableStore.default(spark)
    stored = store.save(bank_scorecard_frame(spark, data_dir), "bank_scorecard", csv=True)
    return sc.rank_scorecard(stored)


def scorecard_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's headline columns, highest score first."""
    return sc.scorecard_brief(bank_scorecard_frame(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio-wide means of NPA ratio, capital ratio, ROE and score, and strong and weak bank counts."""
    return reports.portfolio_kpis(bank_scorecard_frame(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of banks per overall rating."""
    return reports.rating_distribution(bank_scorecard_frame(spark, data_dir))


def report_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six portfolio measures tested against benchmarks, with status and colour."""
    return reports.executive_summary(reports.portfolio_kpis(bank_scorecard_frame(spark, data_dir)))


def report_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted scorecard report table with colours."""
    return reports.scorecard_table(bank_scorecard_frame(spark, data_dir))


def report_capital_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital ratio against the 10.5% minimum per bank, with buffer, status and assessment."""
    return reports.capital_adequacy_table(bank_scorecard_frame(spark, data_dir))


def report_asset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPA ratio, health and trend per bank beside loan exposure and NPA loan count."""
    kpis = financial_jobs.kpi_financials_frame(spark, data_dir)
    loans = loan_jobs.kpi_loan_summary_frame(spark, data_dir)
    return reports.asset_quality_table(sc.bank_scorecard(kpis, loans, more=["NPA_Count"]), kpis)


def report_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan KPI columns per bank, formatted, with colours."""
    return reports.loan_portfolio_table(loan_jobs.kpi_loan_summary_frame(spark, data_dir))


_SCORE_SQL = """
  (CASE WHEN Profitability_Rating = 'Excellent' THEN 25 WHEN Profitability_Rating = 'Good' THEN 18
        WHEN Profitability_Rating = 'Fair' THEN 10 ELSE 3 END)
  + (CASE WHEN NPA_Health = 'Healthy' THEN 25 WHEN NPA_Health = 'Watch' THEN 15 ELSE 5 END)
  + (CASE WHEN Basel_Status = 'Well Capitalised' THEN 25 WHEN Basel_Status = 'Adequately Capitalised' THEN 15
          ELSE 5 END)
  + (CASE WHEN ROE_Pct > 12 THEN 25 WHEN ROE_Pct > 9 THEN 18 WHEN ROE_Pct > 6 THEN 10 ELSE 3 END)
"""


def scorecard_sql(kpis_sql: str, keys: str = "Bank") -> str:
    """The scorecard in SQL: last non-null value of each column per ``keys``, loan health, score."""
    return f"""
WITH k AS ({kpis_sql}), l AS ({loan_jobs.KPI_LOAN_SUMMARY_SQL}), snap AS (
  SELECT {keys},
    arg_max(Revenue_Bn, Date) FILTER (WHERE Revenue_Bn IS NOT NULL) AS Revenue_Bn,
    arg_max(Net_Income_Bn, Date) FILTER (WHERE Net_Income_Bn IS NOT NULL) AS Net_Income_Bn,
    arg_max(Profit_Margin_Pct, Date) FILTER (WHERE Profit_Margin_Pct IS NOT NULL) AS Profit_Margin_Pct,
    arg_max(Cost_to_Income, Date) FILTER (WHERE Cost_to_Income IS NOT NULL) AS Cost_to_Income,
    arg_max(NPA_Ratio_Pct, Date) FILTER (WHERE NPA_Ratio_Pct IS NOT NULL) AS NPA_Ratio_Pct,
    arg_max(ROE_Pct, Date) FILTER (WHERE ROE_Pct IS NOT NULL) AS ROE_Pct,
    arg_max(Capital_Ratio_Pct, Date) FILTER (WHERE Capital_Ratio_Pct IS NOT NULL) AS Capital_Ratio_Pct,
    arg_max(NPA_Health, Date) FILTER (WHERE NPA_Health IS NOT NULL) AS NPA_Health,
    arg_max(Basel_Status, Date) FILTER (WHERE Basel_Status IS NOT NULL) AS Basel_Status,
    arg_max(Profitability_Rating, Date) FILTER (WHERE Profitability_Rating IS NOT NULL) AS Profitability_Rating
  FROM k GROUP BY {keys}
), j AS (
  SELECT snap.*, l.NPA_Rate_Pct, l.Portfolio_Health, l.Total_Exposure_Mn,
    CAST({_SCORE_SQL} AS INTEGER) AS Overall_Health_Score
  FROM snap JOIN l ON snap.Bank = l.Bank
)
SELECT *, CASE WHEN Overall_Health_Score >= 80 THEN 'Strong' WHEN Overall_Health_Score >= 60 THEN 'Stable'
  WHEN Overall_Health_Score >= 40 THEN 'Weak' ELSE 'Critical' END AS Overall_Rating
FROM j
"""


# The scorecard: last non-null value of each column, joined with loan health, scored.
BANK_SCORECARD_SQL = scorecard_sql(financial_jobs.KPI_FINANCIALS_SQL) + " ORDER BY Overall_Health_Score DESC, Bank"

# Portfolio-wide KPI cards over the scorecard.
PORTFOLIO_KPIS_SQL = f"""
WITH s AS ({BANK_SCORECARD_SQL})
SELECT avg(NPA_Ratio_Pct) AS Avg_NPA_Ratio_Pct, avg(Capital_Ratio_Pct) AS Avg_Capital_Ratio_Pct,
  avg(ROE_Pct) AS Avg_ROE_Pct, avg(Overall_Health_Score) AS Avg_Health_Score,
  CAST(count(*) FILTER (WHERE Overall_Rating = 'Strong') AS BIGINT) AS Strong_Banks,
  CAST(count(*) FILTER (WHERE Overall_Rating IN ('Weak', 'Critical')) AS BIGINT) AS Weak_Banks,
  CAST(count(*) AS BIGINT) AS Banks
FROM s
"""

# Number and share of banks per rating.
RATING_DISTRIBUTION_SQL = f"""
WITH s AS ({BANK_SCORECARD_SQL})
SELECT Overall_Rating, CAST(count(*) AS BIGINT) AS n,
  count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY Overall_Rating
"""


def _fixed(col: str, places: int, suffix: str = "", sign: bool = False) -> str:
    spec = "{:" + ("+" if sign else "") + f".{places}f" + "}"
    tail = f" || '{suffix}'" if suffix else ""
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE format('{spec}', {col}){tail} END"


def _label_colour(col: str) -> str:
    return (
        f"CASE WHEN {col} IN ('Strong', 'Healthy', 'Well Capitalised', 'Improving') THEN 'green' "
        f"WHEN {col} = 'Stable' THEN 'blue' WHEN {col} IN ('Watch', 'Adequately Capitalised') THEN 'amber' "
        f"WHEN {col} IN ('Weak', 'Stressed', 'Under Pressure', 'Worsening', 'Critical') THEN 'red' "
        "ELSE 'grey' END"
    )


def _below(col: str, green: float, amber: float) -> str:
    return f"CASE WHEN {col} < {green} THEN 'green' WHEN {col} < {amber} THEN 'amber' ELSE 'red' END"


def _at_least(col: str, green: float, amber: float) -> str:
    return f"CASE WHEN {col} >= {green} THEN 'green' WHEN {col} >= {amber} THEN 'amber' ELSE 'red' END"


# The formatted scorecard report table.
REPORT_SCORECARD_SQL = f"""
WITH s AS ({scorecard_sql(financial_jobs.KPI_FINANCIALS_SQL)})
SELECT Bank AS Institution, {_fixed('Revenue_Bn', 2)} AS Revenue,
  {_fixed('Profit_Margin_Pct', 1, '%')} AS Profit_Margin, {_fixed('NPA_Ratio_Pct', 2, '%')} AS NPA_Ratio,
  {_fixed('ROE_Pct', 1, '%')} AS ROE, {_fixed('Capital_Ratio_Pct', 1, '%')} AS Capital_Ratio,
  NPA_Health, Basel_Status, Overall_Rating, CAST(Overall_Health_Score AS VARCHAR) AS Score,
  {_below('NPA_Ratio_Pct', 2, 4)} AS npa_colour, {_at_least('ROE_Pct', 12, 8)} AS roe_colour,
  {_at_least('Capital_Ratio_Pct', 15, 10)} AS capital_colour, {_label_colour('Overall_Rating')} AS rating_colour
FROM s
"""

# The capital adequacy report table.
REPORT_CAPITAL_ADEQUACY_SQL = f"""
WITH s AS ({scorecard_sql(financial_jobs.KPI_FINANCIALS_SQL)}), b AS (
  SELECT *, Capital_Ratio_Pct - 10.5 AS buffer FROM s
)
SELECT Bank AS Institution, {_fixed('Capital_Ratio_Pct', 1, '%')} AS Capital_Ratio, '10.5%' AS Minimum,
  {_fixed('buffer', 1, '%', sign=True)} AS Buffer, Basel_Status,
  CASE WHEN Capital_Ratio_Pct >= 15 THEN 'Well above minimum — strong capital position'
       WHEN Capital_Ratio_Pct >= 12 THEN 'Above minimum — adequate buffer maintained'
       ELSE 'Meets minimum — limited buffer, monitor closely' END AS Assessment,
  {_at_least('Capital_Ratio_Pct', 15, 10)} AS capital_colour, {_at_least('buffer', 4, 0)} AS buffer_colour,
  {_label_colour('Basel_Status')} AS status_colour
FROM b
"""

# The asset quality report table.
REPORT_ASSET_QUALITY_SQL = f"""
WITH s AS ({scorecard_sql(financial_jobs.KPI_FINANCIALS_SQL)}),
k AS ({financial_jobs.KPI_FINANCIALS_SQL}),
t AS (SELECT Bank, arg_max(NPA_Trend, Date) AS NPA_Trend FROM k GROUP BY Bank),
l AS ({loan_jobs.KPI_LOAN_SUMMARY_SQL})
SELECT s.Bank AS Institution, {_fixed('s.NPA_Ratio_Pct', 2, '%')} AS NPA_Ratio, s.NPA_Health, t.NPA_Trend,
  CASE WHEN l.Bank IS NULL THEN '—' ELSE {_fixed('l.Total_Exposure_Mn', 1)} END AS Loan_Exposure,
  CASE WHEN l.Bank IS NULL THEN '—' ELSE CAST(l.NPA_Count AS VARCHAR) END AS NPA_Loans,
  s.Portfolio_Health
FROM s LEFT JOIN t ON s.Bank = t.Bank LEFT JOIN l ON s.Bank = l.Bank
"""

# The loan portfolio report table.
REPORT_LOAN_PORTFOLIO_SQL = f"""
WITH l AS ({loan_jobs.KPI_LOAN_SUMMARY_SQL})
SELECT Bank AS Institution, format('{{:,}}', Total_Loans) AS Total_Loans,
  {_fixed('Total_Exposure_Mn', 1)} AS Exposure,
  CASE WHEN Avg_Loan_Size IS NULL THEN NULL ELSE format('{{:,.0f}}', Avg_Loan_Size) END AS Avg_Loan_Size,
  {_fixed('Avg_Interest_Rate', 2, '%')} AS Avg_Rate, CAST(NPA_Count AS VARCHAR) AS NPA_Count,
  {_fixed('NPA_Rate_Pct', 2, '%')} AS NPA_Rate, Portfolio_Health,
  {_below('NPA_Rate_Pct', 2, 4)} AS rate_colour, {_label_colour('Portfolio_Health')} AS health_colour
FROM l
"""

# The executive summary: six portfolio measures against benchmarks.
REPORT_EXECUTIVE_SUMMARY_SQL = f"""
WITH p AS ({PORTFOLIO_KPIS_SQL}), r AS (
  SELECT 'Average NPA Ratio' AS metric, {_fixed('Avg_NPA_Ratio_Pct', 2, '%')} AS value, '< 3.0%' AS benchmark,
    CASE WHEN Avg_NPA_Ratio_Pct >= 3 THEN 'Watch' ELSE 'Healthy' END AS status FROM p
  UNION ALL SELECT 'Average Capital Ratio', {_fixed('Avg_Capital_Ratio_Pct', 2, '%')}, '≥ 10.5%',
    CASE WHEN Avg_Capital_Ratio_Pct >= 10.5 THEN 'Adequate' ELSE 'Below' END FROM p
  UNION ALL SELECT 'Average ROE', {_fixed('Avg_ROE_Pct', 2, '%')}, '≥ 10.0%',
    CASE WHEN Avg_ROE_Pct >= 10 THEN 'Adequate' ELSE 'Below' END FROM p
  UNION ALL SELECT 'Portfolio Health Score', {_fixed('Avg_Health_Score', 1, '/100')}, '≥ 70',
    CASE WHEN Avg_Health_Score >= 70 THEN 'Strong' ELSE 'Watch' END FROM p
  UNION ALL SELECT 'Banks Rated Strong', Strong_Banks || ' of ' || Banks, '≥ 3 of ' || Banks,
    CASE WHEN Strong_Banks >= 3 THEN 'Good' ELSE 'Monitor' END FROM p
  UNION ALL SELECT 'Banks Under Stress', Weak_Banks || ' of ' || Banks, '0 of ' || Banks,
    CASE WHEN Weak_Banks > 0 THEN 'Elevated' ELSE 'Clear' END FROM p
)
SELECT metric, value, benchmark, status, {_label_colour('status')} AS colour FROM r
"""

# Headline scorecard columns.
SCORECARD_BRIEF_SQL = f"""
WITH s AS ({BANK_SCORECARD_SQL})
SELECT Bank, Revenue_Bn, Profit_Margin_Pct, NPA_Ratio_Pct, ROE_Pct, Overall_Health_Score, Overall_Rating FROM s
"""
