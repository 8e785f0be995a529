"""Risk jobs: loss allowance, status migration, stressed loan KPIs, sector risk,
forecast backtest, restatements, rejected records and the retention of table editions.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import credit, default_model, quality
from bankwatch.operators import financials as fin
from bankwatch.operators import forecast as fc
from bankwatch.operators import market as mk
from bankwatch.operators.merge import hash_bucket, merge_latest, replace_partitions
from bankwatch.operators.records import latest_record
from bankwatch.plans.loan_jobs import CLEAN_LOANS_SQL, KPI_LOAN_SUMMARY_SQL, clean_loans_frame
from bankwatch.plans.market_jobs import LATEST_PRICES_SQL
from bankwatch.schemas import STATEMENT_MEASURES
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore


def loan_loss_allowance(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``loan_loss_allowance``: loans, exposure and expected credit loss per bank and impairment stage."""
    report = credit.loss_allowance(raw.loan_book(spark, data_dir), raw.loan_assessments(spark, data_dir))
    return (store or TableStore.default(spark)).save(report, "loan_loss_allowance")


def allowance_movement(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``allowance_movement``: how each bank's expected credit loss moved from month to month."""
    table = credit.allowance_movement(raw.loan_book(spark, data_dir), raw.loan_assessments(spark, data_dir))
    return (store or TableStore.default(spark)).save(table, "allowance_movement")


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal and interest due to each bank per calendar year until its last loan is repaid."""
    return credit.maturity_ladder(raw.loan_book(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each bank's daily return fell below its 99% value at risk, year by year."""
    return mk.var_backtest(raw.share_prices(spark, data_dir))


DEFAULT_MODEL = "loan_default_model"


def loan_default_scores(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Probability of every current loan to be non-performing, never learned from its own outcome.

    The model of all loans is stored; ``score_new_loans`` applies it.
    """
    store = store or TableStore.default(spark)
    terms = default_model.loan_terms(latest_record(raw.loan_book(spark, data_dir), ["Loan_Id"], "Updated_At"))
    model, folds = default_model.fit_default_models(terms)
    if model:
        path = store.new_path("models", DEFAULT_MODEL)
        model.save(path)
        store.save(spark.createDataFrame([(path,)], "Path string"), DEFAULT_MODEL)
    return default_model.score_by_fold(terms, folds)


def score_new_loans(loans: DataFrame, store: TableStore) -> DataFrame:
    """Probability of loans to be non-performing by the stored model."""
    model = PipelineModel.load(store.load(DEFAULT_MODEL).first().Path)
    return default_model.default_probability(default_model.loan_terms(loans), model)


def loan_status_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates: loans and money that moved between repayment statuses from one loan version to the next."""
    return credit.status_migration(raw.loan_book(spark, data_dir))


def stressed_loan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan KPIs of every bank under every loan-stress scenario."""
    return credit.stressed_loan_kpis(clean_loans_frame(spark, data_dir), raw.loan_stress(spark, data_dir))


def systemic_risk(spark: SparkSession, data_dir: str, tail: float = 0.05) -> DataFrame:
    """How hard each bank falls on the sector's worst days of a year, and its beta against the sector."""
    return mk.systemic_risk(raw.share_prices(spark, data_dir), tail)


def forecast_backtest(spark: SparkSession, data_dir: str, min_quarters: int = 12) -> DataFrame:
    """Error of the revenue and NPA forecasts when replayed from every past quarter."""
    kpis = fin.kpi_financials(fin.clean_financials(raw.quarterly_statements(spark, data_dir)))
    return fc.backtest(kpis, min_quarters)


REPORTED_KPIS = "reported_kpi_financials"


def restatement_impact(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the KPI table as first reported, then as restated, and list every figure that changed.

    Both editions are published under one name. The comparison reads the first
    one after it was replaced, as any result opened on it may.
    """
    store = store or TableStore.default(spark)
    filings = raw.quarterly_statements(spark, data_dir)
    original = latest_record(filings, ["Bank", "Quarter"], "Filed_At", first=True)
    first, current = (
        store.save(fin.kpi_financials(fin.clean_financials(df)), REPORTED_KPIS) for df in (original, filings)
    )
    return fin.edition_differences(first, current)


def rejected_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``rejected_records``: every raw record that cleaning drops as invalid, with the column at fault."""
    sources = (f(spark, data_dir) for f in (raw.share_prices, raw.quarterly_statements, raw.loan_book))
    return (store or TableStore.default(spark)).save(quality.rejected_records(*sources), "rejected_records")


STATEMENT_HISTORY = "statement_history"


def expire_table_versions(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, keep_days: int = 400
) -> DataFrame:
    """Publish the statements table as it stood at the end of each year, then remove old editions.

    Each year's filings are merged into the edition before, so an edition adds
    only the partitions that its filings touch. Returns every edition with its
    row count and whether it is still there.
    """
    store = store or TableStore.default(spark)
    utc_day = F.expr("date_from_unix_date(cast(unix_micros(Filed_At) div 86400000000 AS int))")
    filings = raw.quarterly_statements(spark, data_dir)
    year = F.year(utc_day)
    first, last = filings.agg(F.min(year), F.max(year)).first()
    keys, rule, published = ["Bank", "Quarter"], hash_bucket("Bank"), []
    for y in range(first, last + 1) if first else ():
        filed, end = filings.where(year == y), dt.date(y, 12, 31)
        if y == first:
            rows = latest_record(filed, keys, "Filed_At")
            replace_partitions(rows, store, STATEMENT_HISTORY, None, rule, dated=end)
        else:
            merge_latest(store, STATEMENT_HISTORY, filed, keys, "Filed_At", rule, dated=end)
        published.append((store.current(STATEMENT_HISTORY).number, end, store.load(STATEMENT_HISTORY).count()))
    left = {e.number for e in store.expire(STATEMENT_HISTORY, keep_days)}
    rows = [(end, n, number in left) for number, end, n in published]
    return spark.createDataFrame(rows, "Edition date, n bigint, Kept boolean")


# Expected credit loss of current loans, by their latest assessment.
LOAN_LOSS_ALLOWANCE_SQL = """
WITH loans AS (
  SELECT Loan_Id, Bank FROM loan_book QUALIFY row_number() OVER (PARTITION BY Loan_Id ORDER BY Updated_At DESC) = 1
), latest AS (
  SELECT Loan_Id, Stage, Exposure,
    CASE Stage WHEN 1 THEN Exposure * PD_12M * LGD WHEN 2 THEN Exposure * PD_Lifetime * LGD WHEN 3 THEN Exposure * LGD END AS loss
  FROM loan_assessments QUALIFY row_number() OVER (PARTITION BY Loan_Id ORDER BY Assessed_On DESC) = 1
), usable AS (SELECT * FROM latest WHERE isfinite(loss))
SELECT Bank, Stage, count(*) AS Loans, sum(Exposure) / 1e6 AS Exposure_Mn, sum(loss) / 1e6 AS Allowance_Mn,
  sum(loss) / nullif(sum(Exposure), 0) * 100 AS Coverage_Pct
FROM loans LEFT JOIN usable USING (Loan_Id) GROUP BY Bank, Stage
"""

# Monthly movement of the expected credit loss, from every assessment and the one before.
ALLOWANCE_MOVEMENT_SQL = """
WITH loans AS (
  SELECT Loan_Id, Bank FROM loan_book QUALIFY row_number() OVER (PARTITION BY Loan_Id ORDER BY Updated_At DESC) = 1
), a AS (
  SELECT DISTINCT ON (Loan_Id, Assessed_On) Loan_Id, Assessed_On, Stage,
    CASE Stage WHEN 1 THEN Exposure * PD_12M * LGD WHEN 2 THEN Exposure * PD_Lifetime * LGD WHEN 3 THEN Exposure * LGD END AS loss
  FROM loan_assessments
), u AS (
  SELECT Loan_Id, Assessed_On, CASE WHEN isfinite(loss) THEN Stage END AS stage, CASE WHEN isfinite(loss) THEN loss ELSE 0 END AS loss FROM a
), m AS (
  SELECT Bank, CAST(date_trunc('month', Assessed_On) AS DATE) AS Month, loss - coalesce(lag(loss) OVER w, 0) AS change,
    row_number() OVER w = 1 AS first, stage IS DISTINCT FROM lag(stage) OVER w AS moved
  FROM u JOIN loans USING (Loan_Id) WINDOW w AS (PARTITION BY Loan_Id ORDER BY Assessed_On)
), t AS (
  SELECT Bank, Month, coalesce(sum(change) FILTER (WHERE first), 0) / 1e6 AS New_Mn,
    coalesce(sum(change) FILTER (WHERE NOT first AND moved), 0) / 1e6 AS Transfer_Mn,
    coalesce(sum(change) FILTER (WHERE NOT first AND NOT moved), 0) / 1e6 AS Remeasured_Mn, sum(change) / 1e6 AS net
  FROM m GROUP BY ALL
)
SELECT Bank, Month, coalesce(sum(net) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS Opening_Mn,
  New_Mn, Transfer_Mn, Remeasured_Mn, sum(net) OVER w AS Closing_Mn
FROM t WINDOW w AS (PARTITION BY Bank ORDER BY Month)
"""

# Every instalment of every loan on its own.
MATURITY_LADDER_SQL = """
WITH l AS (
  SELECT Bank, Amount AS a, Interest_Rate / 1200 AS r, 12 * Tenor_Years AS n, Issue_Date AS d FROM (
    SELECT * FROM loan_book QUALIFY row_number() OVER (PARTITION BY Loan_Id ORDER BY Updated_At DESC) = 1
  ) WHERE Amount > 0 AND NOT isnan(Amount) AND Interest_Rate BETWEEN 1 AND 25 AND Issue_Date IS NOT NULL AND Tenor_Years > 0
), k AS (SELECT *, unnest(range(1, n + 1)) AS k FROM l), p AS (
  SELECT Bank, year(date_trunc('month', d) + to_months(CAST(k AS INTEGER))) AS y,
    a * r * pow(1 + r, k - 1) / (pow(1 + r, n) - 1) AS principal, a * r * pow(1 + r, n) / (pow(1 + r, n) - 1) AS paid
  FROM k
)
SELECT Bank, CAST(y AS INTEGER) AS Year, count(*) AS Instalments, sum(principal) / 1e6 AS Principal_Mn,
  sum(paid - principal) / 1e6 AS Interest_Mn
FROM p GROUP BY Bank, y
"""

# Returns against the third-lowest of the 250 before them.
VAR_BACKTEST_SQL = f"""
WITH p AS (
  SELECT Bank, Date, Daily_Return AS own, list(Daily_Return) OVER (PARTITION BY Bank ORDER BY Date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS past
  FROM ({LATEST_PRICES_SQL}) WHERE Close > 0 AND Volume IS NOT NULL AND Daily_Return IS NOT NULL
), t AS (SELECT Bank, year(Date) AS y, own, list_sort(past)[3] AS var FROM p WHERE len(past) = 250)
SELECT Bank, CAST(y AS INTEGER) AS Year, count(*) AS Tested_Days, count(*) FILTER (WHERE own < var) AS Exceptions,
  max(var - own) FILTER (WHERE own < var) * 100 AS Worst_Excess_Pct,
  CASE WHEN Exceptions < 5 THEN 'green' WHEN Exceptions < 10 THEN 'amber' ELSE 'red' END AS Zone
FROM t GROUP BY Bank, y
"""

# Moves between repayment statuses from one version of a loan to the next.
LOAN_STATUS_MIGRATION_SQL = """
WITH names AS (
  SELECT unnest(['Current', '30-day DPD', '60-day DPD', '90+ DPD', 'Written Off']) AS name
), versions AS (
  SELECT DISTINCT Loan_Id, Updated_At, Bank, Amount, coalesce(name, 'Unknown') AS status
  FROM loan_book LEFT JOIN names ON lower(trim(Status)) = lower(name)
), moves AS (
  SELECT *, lag(status) OVER (PARTITION BY Loan_Id ORDER BY Updated_At) AS old FROM versions
)
SELECT Bank, old AS From_Status, status AS To_Status, count(*) AS Transitions,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY Bank, old) AS Share_Pct,
  coalesce(sum(Amount) FILTER (WHERE Amount > 0 AND isfinite(Amount)), 0) / 1e6 AS Amount_Mn
FROM moves WHERE old IS NOT NULL GROUP BY Bank, old, status
"""

# Loan KPIs with the flags of each loan multiplied by its scenario's factor.
STRESSED_LOAN_KPIS_SQL = f"""
WITH base AS ({KPI_LOAN_SUMMARY_SQL}), c AS ({CLEAN_LOANS_SQL}), flags AS (
  SELECT s.Scenario, c.Bank, sum(c.Is_NPA * coalesce(m.NPA_Mult, 1)) AS total, count(c.Is_NPA) AS n
  FROM c CROSS JOIN (SELECT DISTINCT Scenario FROM loan_stress) s
  LEFT JOIN loan_stress m ON m.Scenario = s.Scenario AND m.Loan_Type = c.Loan_Type AND m.Region = c.Region
  GROUP BY s.Scenario, c.Bank
), r AS (SELECT *, round_even(total / nullif(n, 0) * 100 * 100, 0) / 100 AS rate FROM flags)
SELECT Scenario, Bank, Total_Loans, Total_Exposure_Mn, Avg_Loan_Size, Avg_Interest_Rate,
  coalesce(total, 0) AS NPA_Count, rate AS NPA_Rate_Pct,
  CASE WHEN rate < 1.5 THEN 'Healthy' WHEN rate < 3.0 THEN 'Watch' ELSE 'Stressed' END AS Portfolio_Health
FROM r JOIN base USING (Bank)
"""

# Banks against the mean return of all banks.
SYSTEMIC_RISK_SQL = f"""
WITH p AS (
  SELECT Bank, Date, year(Date) AS y, Daily_Return AS own FROM ({LATEST_PRICES_SQL})
  WHERE Close > 0 AND Volume IS NOT NULL AND Daily_Return IS NOT NULL
), s AS (SELECT Date, y, sum(CAST(own AS DECIMAL(28, 12)))::DOUBLE / count(*) AS sector FROM p GROUP BY ALL), d AS (
  SELECT *, row_number() OVER (PARTITION BY y ORDER BY sector, Date) <= ceil(0.05 * count(*) OVER (PARTITION BY y)) AS worst FROM s
)
SELECT Bank, CAST(p.y AS INTEGER) AS Year, count(*) FILTER (WHERE worst) AS Worst_Days,
  avg(own) FILTER (WHERE worst) * 100 AS Tail_Return_Pct,
  CASE WHEN min(sector) < max(sector) THEN covar_pop(own, sector) / var_pop(sector) END AS Sector_Beta
FROM p JOIN d USING (Date) GROUP BY Bank, p.y
"""

_VALUE = "coalesce(NOT (isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE))), true)"
_FAULTS = [
    ("share_prices", "Date", "Received_At", {"Close": "{v} OR Close <= 0", "Volume": "{v}"}, "PARTITION BY Bank, Date"),
    ("quarterly_statements", "Date", "Filed_At", dict.fromkeys(STATEMENT_MEASURES, "{v}"), "PARTITION BY Bank, Quarter"),
    ("loan_book", "Issue_Date", "Updated_At", {"Amount": "{v} OR Amount <= 0", "Interest_Rate": "{v} OR Interest_Rate NOT BETWEEN 1 AND 25"}, ""),
]

# Raw records with an invalid value, one row for each of them.
REJECTED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS Source, Bank, {'NULL' if key else 'Loan_Id'} AS Loan_Id, {date} AS Record_Date, {version} AS Version_At,"
    f" '{c}' AS Bad_Column, CAST({c} AS DOUBLE) AS Value FROM ("
    + (f"SELECT * FROM {table} QUALIFY row_number() OVER ({key} ORDER BY {version} DESC) = 1" if key else f"SELECT * FROM {table}")
    + f") WHERE {rule.format(v=_VALUE.format(c=c))}"
    for table, date, version, faults, key in _FAULTS
    for c, rule in faults.items()
)
