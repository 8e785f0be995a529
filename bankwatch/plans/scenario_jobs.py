"""Calendar, planning, stress-scenario and validation jobs.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.operators import market as mk
from bankwatch.operators import scenarios as sc
from bankwatch.operators import scorecard as score
from bankwatch.operators import validation as val
from bankwatch.plans import financial_jobs, loan_jobs, market_jobs, scorecard_jobs
from bankwatch.sources import raw


def business_day_spine(spark: SparkSession, data_dir: str, start=sc.DEFAULT_START, end=sc.DEFAULT_END) -> DataFrame:
    """Every Monday-to-Friday date in [start, end] for every registered bank."""
    return sc.business_day_spine(raw.banks(spark, data_dir), start, end)


def quarter_end_spine(spark: SparkSession, data_dir: str, start=sc.DEFAULT_START, end=sc.DEFAULT_END) -> DataFrame:
    """Every quarter end in [start, end] for every registered bank, numbered from 0."""
    return sc.quarter_end_spine(raw.banks(spark, data_dir), start, end)


def growth_baseline_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned quarterly revenue per bank over the default quarter-end calendar."""
    spine = sc.quarter_end_spine(raw.banks(spark, data_dir))
    return sc.growth_baseline(spine, raw.revenue_plans(spark, data_dir))


def growth_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned quarterly revenue per bank, compounding each plan's annual growth."""
    return growth_baseline_frame(spark, data_dir)


def derive_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned statement lines (cost, income, ratios, floors) from planned revenue."""
    return sc.derive_statement(growth_baseline_frame(spark, data_dir), raw.revenue_plans(spark, data_dir))


def plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue, cost and net income of every quarter beside the plan, also for the year to date."""
    return sc.plan_variance(derive_statement(spark, data_dir), financial_jobs.clean_financials_frame(spark, data_dir))


def apply_return_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest price record under every return-shock scenario, shocks added to its return."""
    feed = raw.share_prices(spark, data_dir)
    prices = mk.latest_prices(feed)
    return sc.apply_return_shocks(prices, raw.return_shocks(spark, data_dir), span=feed.select("Date"))


def apply_quarter_stress_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned statements under every quarter-stress scenario."""
    return sc.apply_quarter_stress(
        financial_jobs.clean_financials_frame(spark, data_dir),
        raw.quarter_stress(spark, data_dir),
        span=raw.quarterly_statements(spark, data_dir).select("Date"),
    )


def apply_quarter_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned statements under every scenario, income and NPA ratio scaled in its quarters."""
    return apply_quarter_stress_frame(spark, data_dir)


def stress_test_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per scenario beside the baseline scorecard, per bank."""
    loans = loan_jobs.kpi_loan_summary_frame(spark, data_dir)
    clean = financial_jobs.clean_financials_frame(spark, data_dir)
    baseline = score.bank_scorecard(fin.kpi_financials(clean), loans).select(
        "Bank",
        F.col("Overall_Health_Score").alias("Baseline_Score"),
        F.col("Overall_Rating").alias("Baseline_Rating"),
    )
    span = raw.quarterly_statements(spark, data_dir).select("Date")
    stressed = sc.apply_quarter_stress(clean, raw.quarter_stress(spark, data_dir), span=span)
    kpis = fin.kpi_financials(stressed, partition_by=("Scenario", "Bank"))
    snap = score.latest_snapshot(kpis, keys=("Scenario", "Bank"))
    scored = score.score_banks(snap, loans, keys=("Scenario", "Bank"))
    return scored.join(baseline, "Bank", "inner").select(
        "Scenario",
        "Bank",
        "Baseline_Score",
        "Baseline_Rating",
        F.col("Overall_Health_Score").alias("Stressed_Score"),
        F.col("Overall_Rating").alias("Stressed_Rating"),
        (F.col("Overall_Health_Score") - F.col("Baseline_Score")).cast("int").alias("Score_Change"),
    )


def stressed_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly Sharpe ratio, annual return and drawdown per bank under each return shock."""
    prices = market_jobs.clean_prices_frame(spark, data_dir)
    span = raw.share_prices(spark, data_dir).select("Date")
    paths = sc.shocked_price_paths(prices, raw.return_shocks(spark, data_dir), span=span)
    return mk.yearly_market_kpis(
        paths,
        keys=("Scenario", "Bank"),
        return_col="Shocked_Return",
        close_col="Shocked_Close",
        with_volatility=False,
    )


def compound_price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's price path rebuilt by compounding its daily returns from the first close."""
    return market_jobs.compound_price_path(spark, data_dir)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays in each listed bank's period with no price record in the feed."""
    return val.missing_trading_days(raw.banks(spark, data_dir), raw.share_prices(spark, data_dir))


def missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters missing inside each bank's run of filed statements."""
    return val.missing_quarters(raw.quarterly_statements(spark, data_dir))



# Weekdays of 2019-2024 for every registered bank.
BUSINESS_DAY_SPINE_SQL = """
SELECT Bank, CAST(d AS DATE) AS Date
FROM banks, generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
WHERE isodow(d) <= 5
"""

# Quarter ends of 2019-2024 for every registered bank.
QUARTER_END_SPINE_SQL = """
SELECT Bank, CAST(last_day(d + INTERVAL 2 MONTH) AS DATE) AS Date, CAST(year(d) AS INTEGER) AS Year,
  CAST(quarter(d) AS INTEGER) AS Quarter,
  CAST(row_number() OVER (PARTITION BY Bank ORDER BY d) - 1 AS INTEGER) AS i
FROM banks, generate_series(DATE '2019-01-01', DATE '2024-10-01', INTERVAL 3 MONTH) g(d)
"""

# Planned revenue per bank and quarter.
GROWTH_BASELINE_SQL = f"""
WITH s AS ({QUARTER_END_SPINE_SQL})
SELECT s.Bank, s.Date, s.Year, s.Quarter, s.i, p.Base_Revenue_Bn * pow(1 + p.Growth, s.i / 4.0) AS Planned_Revenue_Bn
FROM s JOIN revenue_plans p ON s.Bank = p.Bank
"""

# Planned statement lines.
DERIVE_STATEMENT_SQL = f"""
WITH g AS ({GROWTH_BASELINE_SQL}), j AS (
  SELECT g.*, p.Cost_Ratio, p.Retention, p.NPA_Base, g.Planned_Revenue_Bn * p.Cost_Ratio AS cost
  FROM g JOIN revenue_plans p ON g.Bank = p.Bank
)
SELECT Bank, Date, Year, Quarter,
  round_even(CASE WHEN Planned_Revenue_Bn < 0.1 THEN 0.1 ELSE Planned_Revenue_Bn END * 1000, 0) / 1000 + 0.0
    AS Revenue_Bn,
  round_even(cost * 1000, 0) / 1000 + 0.0 AS Operating_Cost_Bn,
  round_even((Planned_Revenue_Bn - cost) * Retention * 1000, 0) / 1000 + 0.0 AS Net_Income_Bn,
  round_even(Cost_Ratio * 100 * 100, 0) / 100 + 0.0 AS Cost_to_Income,
  round_even(CASE WHEN NPA_Base * 100 < 0.5 THEN 0.5 ELSE NPA_Base * 100 END * 1000, 0) / 1000 + 0.0
    AS NPA_Ratio_Pct
FROM j
"""

# Plan and actuals, quarter by quarter.
PLAN_VARIANCE_SQL = f"""
WITH p AS (
  UNPIVOT (SELECT Bank, Year, Quarter, Revenue_Bn, Operating_Cost_Bn, Net_Income_Bn FROM ({DERIVE_STATEMENT_SQL}))
  ON Revenue_Bn, Operating_Cost_Bn, Net_Income_Bn INTO NAME Measure VALUE Planned
), a AS (
  UNPIVOT (SELECT Bank, Year, Quarter, Revenue_Bn, Operating_Cost_Bn, Net_Income_Bn FROM ({financial_jobs.CLEAN_FINANCIALS_SQL}))
  ON Revenue_Bn, Operating_Cost_Bn, Net_Income_Bn INTO NAME Measure VALUE Actual
), quarters AS (
  SELECT Bank, Year, Quarter FROM ({DERIVE_STATEMENT_SQL}) UNION SELECT Bank, Year, Quarter FROM ({financial_jobs.CLEAN_FINANCIALS_SQL})
), j AS (
  SELECT * FROM quarters CROSS JOIN (SELECT unnest(['Revenue_Bn', 'Operating_Cost_Bn', 'Net_Income_Bn']) AS Measure)
  LEFT JOIN p USING (Bank, Year, Quarter, Measure) LEFT JOIN a USING (Bank, Year, Quarter, Measure)
), s AS (
  SELECT *, sum(Planned) FILTER (WHERE Actual IS NOT NULL) OVER w AS ps, sum(Actual) FILTER (WHERE Planned IS NOT NULL) OVER w AS s
  FROM j WINDOW w AS (PARTITION BY Bank, Year, Measure ORDER BY Quarter)
)
SELECT Bank, CAST(Year AS INTEGER) AS Year, CAST(Quarter AS INTEGER) AS Quarter, Measure, Planned, Actual,
  Actual - Planned AS Variance, (Actual - Planned) / nullif(abs(Planned), 0) * 100 AS Variance_Pct,
  (s - ps) / nullif(abs(ps), 0) * 100 AS YTD_Variance_Pct
FROM s
"""

# Returns under every scenario's shocks.
APPLY_RETURN_SHOCKS_SQL = f"""
WITH p AS ({market_jobs.LATEST_PRICES_SQL}), s AS (SELECT DISTINCT Scenario FROM return_shocks)
SELECT s.Scenario, p.Bank, p.Date, p.Daily_Return,
  p.Daily_Return + coalesce((SELECT sum(Delta) FROM return_shocks r
    WHERE r.Scenario = s.Scenario AND r.Start_Date <= p.Date AND p.Date <= r.End_Date), 0) AS Shocked_Return
FROM p, s
"""

# Statements under every scenario's quarterly stress.
APPLY_QUARTER_STRESS_SQL = f"""
WITH c AS ({financial_jobs.CLEAN_FINANCIALS_SQL}), s AS (SELECT DISTINCT Scenario FROM quarter_stress), j AS (
  SELECT s.Scenario, c.Quarter, c.Date, c.Bank, c.Revenue_Bn, c.Operating_Cost_Bn,
    CASE WHEN q.Scenario IS NULL THEN c.Net_Income_Bn ELSE c.Net_Income_Bn * q.Income_Mult END AS Net_Income_Bn,
    c.Cost_to_Income,
    CASE WHEN q.Scenario IS NULL THEN c.NPA_Ratio_Pct ELSE c.NPA_Ratio_Pct * q.NPA_Mult END AS NPA_Ratio_Pct,
    c.ROE_Pct, c.Capital_Ratio_Pct, c.Year
  FROM c CROSS JOIN s
  LEFT JOIN quarter_stress q ON q.Scenario = s.Scenario AND q.Year = c.Year AND q.Quarter = c.Quarter
)
SELECT *, round_even(Net_Income_Bn / NULLIF(Revenue_Bn, 0) * 100 * 100, 0) / 100 + 0.0 AS Profit_Margin_Pct,
  CASE WHEN NPA_Ratio_Pct < 2.5 THEN 'Healthy' WHEN NPA_Ratio_Pct < 4.0 THEN 'Watch' ELSE 'Stressed' END
    AS NPA_Health
FROM j
"""

# Compounded price path from each bank's first close.
COMPOUND_PRICE_PATH_SQL = f"""
WITH p AS ({market_jobs.LATEST_PRICES_SQL}), o AS (
  SELECT *, row_number() OVER (PARTITION BY Bank ORDER BY Date) AS rn,
    first_value(Close) OVER (PARTITION BY Bank ORDER BY Date) AS c0
  FROM p
)
SELECT Bank, Date, Daily_Return,
  CASE WHEN c0 IS NOT NULL THEN product(CASE WHEN rn = 1 THEN Close ELSE 1 + coalesce(Daily_Return, 0) END)
    OVER (PARTITION BY Bank ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS Path_Close
FROM o
"""

# Listed weekdays without a price record.
MISSING_TRADING_DAYS_SQL = """
WITH b AS (
  SELECT Bank, greatest(Listed_On, DATE '2019-01-01') AS lo,
    least(coalesce(Delisted_On, DATE '2024-12-31'), DATE '2024-12-31') AS hi
  FROM banks WHERE Listed_On IS NOT NULL
), e AS (
  SELECT Bank, CAST(d AS DATE) AS Date FROM b, generate_series(lo, hi, INTERVAL 1 DAY) g(d)
  WHERE lo <= hi AND isodow(d) <= 5
)
SELECT Bank, Date FROM e
WHERE NOT EXISTS (SELECT 1 FROM share_prices p WHERE p.Bank = e.Bank AND p.Date = e.Date)
"""

# Quarters missing inside each bank's filed run.
MISSING_QUARTERS_SQL = """
WITH f AS (SELECT DISTINCT Bank, year(Date) * 4 + quarter(Date) - 1 AS q FROM quarterly_statements),
b AS (SELECT Bank, min(q) AS lo, max(q) AS hi FROM f GROUP BY Bank),
e AS (SELECT Bank, g.q FROM b, generate_series(lo + 1, hi - 1) g(q) WHERE hi - lo >= 2)
SELECT Bank, CAST(floor(q / 4) AS INTEGER) AS Year, CAST(q % 4 + 1 AS INTEGER) AS Quarter FROM e
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.Bank = e.Bank AND f.q = e.q)
"""

# Baseline and stressed scores per scenario and bank.
STRESS_TEST_SCORECARD_SQL = f"""
WITH st AS ({scorecard_jobs.scorecard_sql(financial_jobs.kpi_sql(APPLY_QUARTER_STRESS_SQL, "Scenario, Bank"), "Scenario, Bank")}),
base AS ({scorecard_jobs.scorecard_sql(financial_jobs.KPI_FINANCIALS_SQL)})
SELECT st.Scenario, st.Bank, base.Overall_Health_Score AS Baseline_Score, base.Overall_Rating AS Baseline_Rating,
  st.Overall_Health_Score AS Stressed_Score, st.Overall_Rating AS Stressed_Rating,
  CAST(st.Overall_Health_Score - base.Overall_Health_Score AS INTEGER) AS Score_Change
FROM st JOIN base ON st.Bank = base.Bank
"""

# Yearly market KPIs per scenario on shocked returns and compounded shocked closes.
STRESSED_MARKET_KPIS_SQL = f"""
WITH c AS ({market_jobs.CLEAN_PRICES_SQL}), s AS (SELECT DISTINCT Scenario FROM return_shocks), j AS (
  SELECT s.Scenario, c.Bank, c.Date, c.Year, c.Close,
    c.Daily_Return + coalesce((SELECT sum(Delta) FROM return_shocks r
      WHERE r.Scenario = s.Scenario AND r.Start_Date <= c.Date AND c.Date <= r.End_Date), 0) AS r2
  FROM c, s
), o AS (
  SELECT *, row_number() OVER (PARTITION BY Scenario, Bank ORDER BY Date) AS rn,
    first_value(Close) OVER (PARTITION BY Scenario, Bank ORDER BY Date) AS c0
  FROM j
), p AS (
  SELECT *, CASE WHEN c0 IS NOT NULL THEN product(CASE WHEN rn = 1 THEN Close ELSE 1 + coalesce(r2, 0) END)
    OVER (PARTITION BY Scenario, Bank ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cl
  FROM o
), d AS (
  SELECT *, cl / NULLIF(max(cl) OVER (PARTITION BY Scenario, Bank, Year ORDER BY Date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS dd,
    r2 - 0.02 / 252 AS e
  FROM p
), a AS (
  SELECT Scenario, Bank, Year, avg(e) AS m, stddev_samp(e) AS sd, product(1 + r2) AS g, min(dd) AS mdd
  FROM d GROUP BY Scenario, Bank, Year
)
SELECT Scenario, Bank, Year,
  CASE WHEN sd IS NOT NULL AND sd >= 1e-12 THEN round_even(m / sd * sqrt(252) * 1000, 0) / 1000 + 0.0
       ELSE 0.0 END AS Sharpe_Ratio,
  round_even((g - 1) * 100 * 100, 0) / 100 + 0.0 AS Annual_Return_Pct,
  round_even(mdd * 100 * 100, 0) / 100 + 0.0 AS Max_Drawdown_Pct
FROM a
"""
