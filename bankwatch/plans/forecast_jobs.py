"""Forecast and dashboard jobs over the quarterly KPIs and the loan book.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankwatch.operators import dashboard as db
from bankwatch.operators import forecast as fc
from bankwatch.operators import reports
from bankwatch.plans import financial_jobs, loan_jobs
from bankwatch.sources.store import TableStore


def forecasts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-quarter trend forecasts of revenue and NPA ratio per bank, not stored."""
    return fc.forecasts(financial_jobs.kpi_financials_frame(spark, data_dir))


def forecasts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``forecasts`` (and a CSV copy)."""
    store = store or TableStore.default(spark)
    return store.save(forecasts_frame(spark, data_dir), "forecasts", csv=True)


def fit_quadratic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic coefficients and in-sample error of every (bank, metric) series."""
    kpis = financial_jobs.kpi_financials_frame(spark, data_dir)
    return fc.fit_quadratic_trend(fc.metric_series(kpis)).select(*fc.MODEL_COLUMNS)


def select_metric_forecast(spark: SparkSession, data_dir: str, metric: str = "Revenue_Bn") -> DataFrame:
    """One metric's forecast rows per bank: bank, period, value and confidence."""
    return fc.select_metric(forecasts_frame(spark, data_dir), metric)


def lookup_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's revenue forecast confidence, from its earliest forecast period."""
    return fc.earliest_confidence(forecasts_frame(spark, data_dir))


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and NPA forecasts as matrices of banks by periods, one block of rows per metric."""
    return fc.forecast_pivot(forecasts_frame(spark, data_dir))


def report_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue outlook report table: banks down, forecast periods across."""
    return reports.revenue_outlook_table(fc.select_metric(forecasts_frame(spark, data_dir), "Revenue_Bn"))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue, margin and cost-to-income per bank, then the revenue forecast."""
    kpis = financial_jobs.kpi_financials_frame(spark, data_dir)
    return db.performance_trend(kpis, fc.forecasts(kpis))


def npa_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPA ratio per bank and quarter with the bank's peak quarters marked."""
    return db.npa_history(financial_jobs.kpi_financials_frame(spark, data_dir))


def npa_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPA rate of the cleaned loan book by loan type and by region."""
    return db.npa_by_segment(loan_jobs.clean_loans_frame(spark, data_dir))


def portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count, exposure and exposure share by loan type, region and status."""
    return db.portfolio_mix(loan_jobs.clean_loans_frame(spark, data_dir))


def loan_drilldown(spark: SparkSession, data_dir: str, banks: Sequence[str] | None = None) -> DataFrame:
    """Loan totals by bank, loan type and region with subtotals, for all or the selected banks."""
    return db.loan_drilldown(loan_jobs.clean_loans_frame(spark, data_dir), banks)


_FIT_SQL = f"""
WITH k AS ({financial_jobs.KPI_FINANCIALS_SQL}), s AS (
  SELECT Bank, 'Revenue_Bn' AS Metric, Year, Quarter, Revenue_Bn AS y FROM k
  UNION ALL SELECT Bank, 'NPA_Ratio_Pct', Year, Quarter, NPA_Ratio_Pct FROM k
), t AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Bank, Metric ORDER BY Year, Quarter) - 1 AS DOUBLE) AS t
  FROM s WHERE y IS NOT NULL
), sums AS (
  SELECT Bank, Metric, CAST(count(*) AS DOUBLE) AS n, sum(y) AS s0, sum(t * y) AS s1, sum(t * t * y) AS s2,
    arg_max(Year, t) AS last_year, arg_max(Quarter, t) AS last_quarter
  FROM t GROUP BY Bank, Metric
), terms AS (
  SELECT *, (n - 1) / 2 AS m, (n * n - 1) / 12 AS kk, s0 / n AS mean,
    CASE WHEN n * (n * n - 1) / 12 > 0 THEN (s1 - (n - 1) / 2 * s0) / (n * (n * n - 1) / 12) ELSE 0.0 END AS bu,
    CASE WHEN n * (n * n - 1) * (n * n - 4) / 180 > 0 THEN
      ((s2 - 2 * ((n - 1) / 2) * s1 + ((n - 1) / 2) * ((n - 1) / 2) * s0) - (n * n - 1) / 12 * s0)
      / (n * (n * n - 1) * (n * n - 4) / 180) ELSE 0.0 END AS bp
  FROM sums
), err AS (
  SELECT terms.Bank, terms.Metric,
    avg(abs(t.y - (mean + bu * (t.t - m) + bp * ((t.t - m) * (t.t - m) - kk)))
        / greatest(abs(t.y), 2.220446049250313e-16)) * 100 AS mape
  FROM terms JOIN t ON terms.Bank = t.Bank AND terms.Metric = t.Metric
  GROUP BY terms.Bank, terms.Metric
)
SELECT terms.*, err.mape FROM terms JOIN err ON terms.Bank = err.Bank AND terms.Metric = err.Metric
"""

# Per-series quadratic trend coefficients and in-sample error.
FIT_QUADRATIC_TREND_SQL = f"""
WITH f AS ({_FIT_SQL})
SELECT Bank, Metric, CAST(n AS BIGINT) AS n, mean - bu * m + bp * (m * m - kk) AS Intercept,
  bu - 2 * m * bp AS Linear, bp AS Quadratic, mape AS MAPE_Pct
FROM f
"""

# Four forecast quarters per series with bands and confidence.
FORECASTS_SQL = f"""
WITH f AS ({_FIT_SQL}), h AS (
  SELECT f.*, i, n - 1 + 1 + i AS tt, last_year * 4 + last_quarter - 1 + i AS idx
  FROM f, range(1, 5) r(i)
), v AS (
  SELECT *, mean + bu * (tt - m) + bp * ((tt - m) * (tt - m) - kk) AS fv FROM h
)
SELECT Bank, Metric, CASE Metric WHEN 'Revenue_Bn' THEN 'Revenue' ELSE 'NPA Ratio' END AS Metric_Label,
  CAST(floor(idx / 4) AS INTEGER) AS Forecast_Year, CAST(idx % 4 + 1 AS INTEGER) AS Forecast_Quarter,
  concat(CAST(floor(idx / 4) AS INTEGER), '-Q', CAST(idx % 4 + 1 AS INTEGER)) AS Period,
  round_even(greatest(fv, 0) * 1000, 0) / 1000 + 0.0 AS Forecast_Value,
  round_even(greatest(fv - abs(fv) * 0.03 * i, 0) * 1000, 0) / 1000 + 0.0 AS Lower_Bound,
  round_even((fv + abs(fv) * 0.03 * i) * 1000, 0) / 1000 + 0.0 AS Upper_Bound,
  round_even(mape * 100, 0) / 100 + 0.0 AS Model_MAPE_Pct,
  CASE WHEN mape < 5 THEN 'High' WHEN mape < 10 THEN 'Medium' ELSE 'Low' END AS Confidence
FROM v
"""

# Revenue forecast rows for reporting.
SELECT_METRIC_FORECAST_SQL = f"""
WITH f AS ({FORECASTS_SQL})
SELECT Bank, Period, Forecast_Value, Confidence FROM f WHERE Metric = 'Revenue_Bn'
ORDER BY Bank, Forecast_Year, Forecast_Quarter
"""

# Each bank's earliest revenue forecast period and its confidence.
LOOKUP_CONFIDENCE_SQL = f"""
WITH f AS ({FORECASTS_SQL})
SELECT Bank, Period, Confidence FROM f WHERE Metric = 'Revenue_Bn'
QUALIFY row_number() OVER (PARTITION BY Bank ORDER BY Forecast_Year, Forecast_Quarter) = 1
"""

# Actual quarters followed by the revenue forecast.
PERFORMANCE_TREND_SQL = f"""
WITH k AS ({financial_jobs.KPI_FINANCIALS_SQL}), f AS ({FORECASTS_SQL})
SELECT Bank, concat(Year, '-Q', Quarter) AS Period, 'actual' AS kind, Revenue_Bn, Profit_Margin_Pct,
  Cost_to_Income FROM k
UNION ALL
SELECT Bank, Period, 'forecast', Forecast_Value, NULL, NULL FROM f WHERE Metric = 'Revenue_Bn'
"""

# NPA ratio history with peak quarters marked.
NPA_HISTORY_SQL = f"""
WITH k AS ({financial_jobs.KPI_FINANCIALS_SQL})
SELECT Bank, Year, Quarter, concat(Year, '-Q', Quarter) AS Period, NPA_Ratio_Pct,
  NPA_Ratio_Pct = max(NPA_Ratio_Pct) OVER (PARTITION BY Bank) AS is_peak
FROM k
"""

# NPA rate by loan type and by region.
NPA_BY_SEGMENT_SQL = f"""
WITH c AS ({loan_jobs.CLEAN_LOANS_SQL})
SELECT 'Loan_Type' AS dim, Loan_Type AS value, CAST(count(*) AS BIGINT) AS n,
  avg(CAST(Is_NPA AS DOUBLE)) * 100 AS npa_rate_pct FROM c GROUP BY Loan_Type
UNION ALL
SELECT 'Region', Region, CAST(count(*) AS BIGINT), avg(CAST(Is_NPA AS DOUBLE)) * 100 FROM c GROUP BY Region
"""

_MIX_PART = """
SELECT '{d}' AS dim, CAST({d} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  sum(CAST(round(Amount * 100) AS BIGINT)) AS cents FROM c GROUP BY {d}
"""

# Count, exposure and share by loan type, region and status.
PORTFOLIO_MIX_SQL = f"""
WITH c AS ({loan_jobs.CLEAN_LOANS_SQL}), g AS (
  {_MIX_PART.format(d='Loan_Type')} UNION ALL {_MIX_PART.format(d='Region')}
  UNION ALL {_MIX_PART.format(d='Status')}
)
SELECT dim, value, n, CAST(cents AS DOUBLE) / 100 AS exposure,
  CAST(cents AS DOUBLE) / CAST(sum(cents) OVER (PARTITION BY dim) AS DOUBLE) AS share
FROM g
"""

# Drill-down totals with subtotals.
LOAN_DRILLDOWN_SQL = f"""
WITH c AS ({loan_jobs.CLEAN_LOANS_SQL})
SELECT Bank, Loan_Type, Region,
  CAST(bit_count(CAST(GROUPING(Bank, Loan_Type, Region) AS INTEGER)) AS INTEGER) AS level,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(round(Amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS exposure,
  CAST(coalesce(sum(Is_NPA), 0) AS BIGINT) AS npa_count
FROM c GROUP BY ROLLUP (Bank, Loan_Type, Region)
"""

# Forecast values side by side: Metric and Period down, one column per bank.
FORECAST_PIVOT_SQL = f"""
WITH f AS ({FORECASTS_SQL})
SELECT * FROM (PIVOT (SELECT Metric, Period, Bank, Forecast_Value FROM f) ON Period
  USING first(Forecast_Value) GROUP BY Metric, Bank)
ORDER BY Metric, Bank
"""

# Revenue outlook report: 2-place forecast per period and the earliest period's confidence.
REPORT_REVENUE_OUTLOOK_SQL = f"""
WITH f AS ({FORECASTS_SQL}), r AS (
  SELECT Bank, Period, format('{{:.2f}}', round_even(Forecast_Value * 100, 0) / 100) AS v, Confidence
  FROM f WHERE Metric = 'Revenue_Bn'
), c AS (
  SELECT Bank, arg_min(Confidence, Period) AS Confidence FROM r GROUP BY Bank
)
SELECT w.* RENAME (Bank AS Institution), c.Confidence,
  CASE c.Confidence WHEN 'High' THEN 'green' WHEN 'Medium' THEN 'amber' ELSE 'red' END AS confidence_colour
FROM (PIVOT (SELECT Bank, Period, v FROM r) ON Period USING first(v) GROUP BY Bank) w
JOIN c ON w.Bank = c.Bank
"""
