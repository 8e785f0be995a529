"""Whole-pipeline refresh: stored tables, their counts, reruns and the load audit."""

import math
import os
import tempfile

from bankwatch.operators import loans as ln
from bankwatch.plans import financial_jobs as fj
from bankwatch.plans import forecast_jobs as fcj
from bankwatch.plans import loan_jobs as lj
from bankwatch.plans import market_jobs as mj
from bankwatch.plans import refresh_jobs as rj
from bankwatch.plans import scorecard_jobs as scj
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore
from bankwatch.testing import assert_same_rows, spark_rows, sql_frame

# The SQL statement of the job that writes each stored table.
TABLE_SQL = {
    "stock_prices": mj.CLEAN_PRICES_SQL,
    "quarterly_financials": fj.CLEAN_FINANCIALS_SQL,
    "loan_portfolio": lj.CLEAN_LOANS_SQL,
    "kpi_financials": fj.KPI_FINANCIALS_SQL,
    "kpi_stock_performance": mj.KPI_STOCK_PERFORMANCE_SQL,
    "kpi_loan_summary": lj.KPI_LOAN_SUMMARY_SQL,
    "kpi_loan_by_type": lj.KPI_LOAN_BY_TYPE_SQL,
    "bank_scorecard": scj.BANK_SCORECARD_SQL,
    "forecasts": fcj.FORECASTS_SQL,
}


def _counts(df) -> dict:
    return {r["name"]: r["n"] for r in df.collect()}


def test_nightly_refresh_counts_and_rerun(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = _counts(rj.nightly_refresh(spark, data_dir, store))
    assert set(first) == set(TABLE_SQL)
    for name, sql in TABLE_SQL.items():
        assert first[name] == len(sql_frame(sql, data_dir)), name
    kpis_before = spark_rows(store.load("kpi_financials"))
    second = _counts(rj.nightly_refresh(spark, data_dir, store))
    assert second == first
    assert_same_rows(spark_rows(store.load("kpi_financials")), kpis_before)
    assert_same_rows(spark_rows(spark.table("bank_scorecard")), spark_rows(store.load("bank_scorecard")))
    assert spark.table("bank_summary").count() == first["quarterly_financials"]


def test_load_audit_lists_three_tables_and_the_view(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    out = {r["name"]: (r["kind"], r["n"]) for r in rj.load_audit(spark, data_dir, store).collect()}
    assert out == {
        "stock_prices": ("table", len(sql_frame(mj.CLEAN_PRICES_SQL, data_dir))),
        "quarterly_financials": ("table", len(sql_frame(fj.CLEAN_FINANCIALS_SQL, data_dir))),
        "loan_portfolio": ("table", len(sql_frame(lj.CLEAN_LOANS_SQL, data_dir))),
        "bank_summary": ("view", None),
    }


def test_percentiles_on_the_loan_book_against_sorted_amounts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    loans = ln.clean_loans(raw.loan_book(spark, data_dir))
    out = lj.approx_loan_size_percentiles(spark, data_dir).collect()
    amounts = loans.select("Bank", "Loan_Type", "Amount").toPandas()
    groups = {k: sorted(g["Amount"].tolist()) for k, g in amounts.groupby(["Bank", "Loan_Type"])}
    assert {(r.Bank, r.Loan_Type) for r in out} == set(groups)
    for r in out:
        values = groups[(r.Bank, r.Loan_Type)]
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            ranks = [i + 1 for i, a in enumerate(values) if a == v]
            assert ranks, (r.Bank, r.Loan_Type, p, v)
            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n
        assert r.P50 <= r.P90 <= r.P99

