"""Jobs over the quarterly statements: cleaned financials, quarterly KPIs,
the latest quarter and year, and the ``bank_summary`` view.

Each job reads the raw inputs under ``data_dir`` and, where it keeps a stored
table, replaces it in the given :class:`TableStore`. The ``*_SQL`` constants
state the same results in plain SQL over the raw tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore.default(spark)


def clean_financials_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned quarterly statements, not stored."""
    return fin.clean_financials(raw.quarterly_statements(spark, data_dir))


def kpi_financials_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly KPI table, not stored."""
    return fin.kpi_financials(clean_financials_frame(spark, data_dir))


def clean_financials(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``quarterly_financials`` (and a CSV copy) from the raw statements."""
    return _store(spark, store).save(
        clean_financials_frame(spark, data_dir), "quarterly_financials", csv=True
    )


def kpi_financials(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store ``kpi_financials`` (and a CSV copy) from the raw statements."""
    return _store(spark, store).save(
        kpi_financials_frame(spark, data_dir), "kpi_financials", csv=True
    )


def latest_quarter_of(financials: DataFrame, independent_max: bool = False) -> DataFrame:
    """Each bank's most recent quarter with its headline measures.

    By default this is the row with the greatest (Year, Quarter) per bank. With
    ``independent_max`` the bank's maximum year and maximum quarter are taken
    separately, which drops a bank whose last year ends before its best quarter.
    """
    cols = [
        "Bank",
        "Year",
        "Quarter",
        "Revenue_Bn",
        "Net_Income_Bn",
        "Cost_to_Income",
        "NPA_Ratio_Pct",
        "ROE_Pct",
        "NPA_Health",
    ]
    if independent_max:
        maxima = financials.groupBy("Bank").agg(
            F.max("Year").alias("Year"), F.max("Quarter").alias("Quarter")
        )
        return financials.join(maxima, ["Bank", "Year", "Quarter"], "left_semi").select(*cols)
    rest = [c for c in cols if c != "Bank"]
    latest = financials.groupBy("Bank").agg(
        F.max_by(F.struct(*rest), F.struct("Year", "Quarter")).alias("_r")
    )
    return latest.select("Bank", *[F.col(f"_r.{c}").alias(c) for c in rest])


def latest_quarter(spark: SparkSession, data_dir: str, independent_max: bool = False) -> DataFrame:
    """Each bank's most recent quarter of cleaned financials with its headline measures."""
    return latest_quarter_of(clean_financials_frame(spark, data_dir), independent_max)


def latest_year_of(kpis: DataFrame) -> DataFrame:
    """Rows of the latest year present anywhere, ordered by bank and quarter."""
    top = kpis.agg(F.max("Year")).scalar()
    cols = [
        "Bank",
        "Year",
        "Quarter",
        "Revenue_Bn",
        "Net_Income_Bn",
        "Cost_to_Income",
        "NPA_Ratio_Pct",
        "ROE_Pct",
        "Capital_Ratio_Pct",
        "Basel_Status",
        "NPA_Health",
    ]
    return kpis.where(F.col("Year") == top).select(*cols).orderBy("Bank", "Quarter")


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly KPIs of every bank in the latest year present anywhere in the data."""
    return latest_year_of(kpi_financials_frame(spark, data_dir))


BANK_SUMMARY_COLUMNS = [
    "Bank",
    "Year",
    "Quarter",
    "Revenue_Bn",
    "Net_Income_Bn",
    "Cost_to_Income",
    "NPA_Ratio_Pct",
    "ROE_Pct",
    "Capital_Ratio_Pct",
    "NPA_Health",
    "Profit_Margin_Pct",
]


def register_bank_summary(spark: SparkSession, base_table: str = "quarterly_financials") -> DataFrame:
    """Create the ``bank_summary`` view over the stored table if no such object exists.

    The view is a stored query, so it follows later replacements of its base table.
    """
    if not spark.catalog.tableExists("bank_summary"):
        cols = ", ".join(BANK_SUMMARY_COLUMNS)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS bank_summary AS "
            f"SELECT {cols} FROM `{base_table}` ORDER BY Bank, Year, Quarter"
        )
    return spark.table("bank_summary").orderBy("Bank", "Year", "Quarter")


def bank_summary_view(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the cleaned financials, then register and read the ``bank_summary`` view."""
    clean_financials(spark, data_dir, store)
    return register_bank_summary(spark)


# The cleaned financials in SQL over the raw ``quarterly_statements``.
CLEAN_FINANCIALS_SQL = """
WITH latest AS (
  SELECT * FROM quarterly_statements
  QUALIFY row_number() OVER (PARTITION BY Bank, Quarter ORDER BY Filed_At DESC) = 1
), nonan AS (
  SELECT Date, Bank,
    CASE WHEN isfinite(Revenue_Bn) OR isinf(Revenue_Bn) THEN Revenue_Bn END AS Revenue_Bn,
    CASE WHEN isfinite(Operating_Cost_Bn) OR isinf(Operating_Cost_Bn) THEN Operating_Cost_Bn END AS Operating_Cost_Bn,
    CASE WHEN isfinite(Net_Income_Bn) OR isinf(Net_Income_Bn) THEN Net_Income_Bn END AS Net_Income_Bn,
    CASE WHEN isfinite(Cost_to_Income) OR isinf(Cost_to_Income) THEN Cost_to_Income END AS Cost_to_Income,
    CASE WHEN isfinite(NPA_Ratio_Pct) OR isinf(NPA_Ratio_Pct) THEN NPA_Ratio_Pct END AS NPA_Ratio_Pct,
    CASE WHEN isfinite(ROE_Pct) OR isinf(ROE_Pct) THEN ROE_Pct END AS ROE_Pct,
    CASE WHEN isfinite(Capital_Ratio_Pct) OR isinf(Capital_Ratio_Pct) THEN Capital_Ratio_Pct END AS Capital_Ratio_Pct
  FROM latest
), complete AS (
  SELECT Date, Bank,
    CASE WHEN Revenue_Bn < 0 THEN 0.0 ELSE Revenue_Bn END AS Revenue_Bn,
    Operating_Cost_Bn, Net_Income_Bn, Cost_to_Income,
    CASE WHEN NPA_Ratio_Pct < 0 THEN 0.0 WHEN NPA_Ratio_Pct > 15 THEN 15.0 ELSE NPA_Ratio_Pct END AS NPA_Ratio_Pct,
    ROE_Pct,
    CASE WHEN Capital_Ratio_Pct < 8 THEN 8.0 WHEN Capital_Ratio_Pct > 25 THEN 25.0 ELSE Capital_Ratio_Pct END AS Capital_Ratio_Pct
  FROM nonan
  WHERE Revenue_Bn IS NOT NULL AND Operating_Cost_Bn IS NOT NULL AND Net_Income_Bn IS NOT NULL
    AND Cost_to_Income IS NOT NULL AND NPA_Ratio_Pct IS NOT NULL AND ROE_Pct IS NOT NULL
    AND Capital_Ratio_Pct IS NOT NULL
)
SELECT CAST(quarter(Date) AS INTEGER) AS Quarter, Date, Bank, Revenue_Bn, Operating_Cost_Bn,
  Net_Income_Bn, Cost_to_Income, NPA_Ratio_Pct, ROE_Pct, Capital_Ratio_Pct,
  CAST(year(Date) AS INTEGER) AS Year,
  round_even(Net_Income_Bn / NULLIF(Revenue_Bn, 0) * 100 * 100, 0) / 100 + 0.0 AS Profit_Margin_Pct,
  CASE WHEN NPA_Ratio_Pct < 2.5 THEN 'Healthy' WHEN NPA_Ratio_Pct < 4.0 THEN 'Watch' ELSE 'Stressed' END AS NPA_Health
FROM complete
"""

def kpi_sql(source_sql: str, keys: str = "Bank") -> str:
    """Quarterly KPIs in SQL over rows shaped like the cleaned financials, per ``keys``."""
    return f"""
WITH clean AS ({source_sql}), g AS (
  SELECT *,
    (Revenue_Bn / NULLIF(lag(Revenue_Bn) OVER w, 0) - 1) * 100 AS Revenue_Growth_Pct,
    (Net_Income_Bn / NULLIF(lag(Net_Income_Bn) OVER w, 0) - 1) * 100 AS Income_Growth_Pct,
    round_even((100 - Cost_to_Income) * 100, 0) / 100 + 0.0 AS Efficiency_Score,
    (Revenue_Bn / NULLIF(lag(Revenue_Bn) OVER (PARTITION BY {keys}, Quarter ORDER BY Year), 0) - 1) * 100
      AS Revenue_YoY_Pct,
    CASE WHEN Profit_Margin_Pct > 25 THEN 'Excellent' WHEN Profit_Margin_Pct > 15 THEN 'Good'
         WHEN Profit_Margin_Pct > 8 THEN 'Fair' ELSE 'Poor' END AS Profitability_Rating,
    round_even((NPA_Ratio_Pct - lag(NPA_Ratio_Pct) OVER w) * 1000, 0) / 1000 + 0.0 AS NPA_QoQ_Change
  FROM clean
  WINDOW w AS (PARTITION BY {keys} ORDER BY Year, Quarter)
)
SELECT *,
  CASE WHEN NPA_QoQ_Change < -0.05 THEN 'Improving' WHEN NPA_QoQ_Change > 0.05 THEN 'Worsening'
       ELSE 'Stable' END AS NPA_Trend,
  round_even((Capital_Ratio_Pct - 8.0) * 100, 0) / 100 + 0.0 AS Capital_Buffer_Pct,
  CASE WHEN Capital_Ratio_Pct >= 15 THEN 'Well Capitalised'
       WHEN Capital_Ratio_Pct >= 10 THEN 'Adequately Capitalised' ELSE 'Under Pressure' END AS Basel_Status
FROM g
"""


# Quarterly KPIs in SQL over the cleaned financials.
KPI_FINANCIALS_SQL = kpi_sql(CLEAN_FINANCIALS_SQL)

# Each bank's greatest (Year, Quarter) row of the cleaned financials.
LATEST_QUARTER_SQL = f"""
WITH clean AS ({CLEAN_FINANCIALS_SQL})
SELECT Bank, Year, Quarter, Revenue_Bn, Net_Income_Bn, Cost_to_Income, NPA_Ratio_Pct, ROE_Pct, NPA_Health
FROM clean
QUALIFY row_number() OVER (PARTITION BY Bank ORDER BY Year DESC, Quarter DESC) = 1
"""

# KPI rows of the globally latest year.
LATEST_YEAR_SQL = f"""
WITH k AS ({KPI_FINANCIALS_SQL})
SELECT Bank, Year, Quarter, Revenue_Bn, Net_Income_Bn, Cost_to_Income, NPA_Ratio_Pct, ROE_Pct,
  Capital_Ratio_Pct, Basel_Status, NPA_Health
FROM k WHERE Year = (SELECT max(Year) FROM k)
ORDER BY Bank, Quarter
"""

# The bank_summary view's rows.
BANK_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_FINANCIALS_SQL})
SELECT Bank, Year, Quarter, Revenue_Bn, Net_Income_Bn, Cost_to_Income, NPA_Ratio_Pct, ROE_Pct,
  Capital_Ratio_Pct, NPA_Health, Profit_Margin_Pct
FROM clean ORDER BY Bank, Year, Quarter
"""
