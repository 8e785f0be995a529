"""Regulatory submissions: the report tables as they stood on a reporting date."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.operators import forecast as fc
from bankwatch.operators import loans as ln
from bankwatch.operators import reports
from bankwatch.operators import scorecard as sc
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore


def known_by(records: DataFrame, arrival: str, as_of: dt.date) -> DataFrame:
    """Records that arrived by the end of the day ``as_of`` (UTC)."""
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return records.where(F.col(arrival) < F.lit(end))


def report_cells(report: DataFrame, section: str, item: str) -> DataFrame:
    """One row per cell: the report's name, the row's ``item``, the column and its text."""
    fields = [c for c in report.columns if c != item]
    texts = report.select(F.col(item).alias("Item"), *[F.col(c).cast("string").alias(c) for c in fields])
    cells = texts.unpivot("Item", fields, "Field", "Value")
    return cells.select(F.lit(section).alias("Section"), "Item", "Field", "Value")


def regulatory_submission(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, as_of: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """File all report tables as of a reporting date, one row per cell.

    Only statements and loan records that had arrived by then count. The submission, the
    revenue outlook and the KPI tables behind them are stored under names that end in the
    date: filing a date again replaces its tables and leaves those of other dates alone.
    """
    store = store or TableStore.default(spark)
    date = as_of.strftime("%Y_%m_%d")
    filings = known_by(raw.quarterly_statements(spark, data_dir), "Filed_At", as_of)
    loans = known_by(raw.loan_book(spark, data_dir), "Updated_At", as_of)
    # Every report reads these two, so the feeds are read once.
    kpis = store.save(fin.kpi_financials(fin.clean_financials(filings)), f"submission_kpi_financials_{date}", dated=as_of)
    books = store.save(ln.kpi_loan_summary(ln.clean_loans(loans)), f"submission_kpi_loans_{date}", dated=as_of)
    card = sc.bank_scorecard(kpis, books)
    sections = [
        ("report_executive_summary", reports.executive_summary(reports.portfolio_kpis(card)), "metric"),
        ("report_scorecard", reports.scorecard_table(card), "Institution"),
        ("report_capital_adequacy", reports.capital_adequacy_table(card), "Institution"),
        ("report_asset_quality", reports.asset_quality_table(sc.bank_scorecard(kpis, books, more=["NPA_Count"]), kpis), "Institution"),
        ("report_loan_portfolio", reports.loan_portfolio_table(books), "Institution"),
    ]
    cells = reduce(DataFrame.union, [report_cells(table, name, item) for name, table, item in sections])
    store.save(fc.select_metric(fc.forecasts(kpis), "Revenue_Bn"), f"submission_revenue_outlook_{date}", dated=as_of)
    return store.save(cells, f"regulatory_submission_{date}", dated=as_of)
