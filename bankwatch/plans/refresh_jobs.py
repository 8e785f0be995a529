"""Stored-table maintenance: keyed merges, streams, CSV export, the load audit
and the nightly refresh that rebuilds every stored table in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.operators import forecast as fc
from bankwatch.operators import loans as ln
from bankwatch.operators import market as mk
from bankwatch.operators import scorecard as score
from bankwatch.operators.merge import hash_bucket, merge_latest, month_of
from bankwatch.plans import financial_jobs, forecast_jobs, loan_jobs, market_jobs, scorecard_jobs
from bankwatch.schemas import QUARTERLY_STATEMENTS
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore, read_csv, write_csv
from bankwatch.streaming import feeds


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore.default(spark)


def upsert_share_prices(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the price feed of ``data_dir`` into the price table keyed by (Bank, Date).

    Deliveries accumulate in the given store; without one, every feed folder has
    tables of its own. A daily delivery rewrites the current month only.
    """
    table, _ = merge_latest(
        store or TableStore.for_feed(spark, data_dir), "share_prices_latest", raw.share_prices(spark, data_dir),
        ["Bank", "Date"], "Received_At", month_of("Date"),
    )
    return table


def upsert_statements(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge quarterly filings into the statements table keyed by (Bank, Quarter)."""
    table, _ = merge_latest(
        store or TableStore.for_feed(spark, data_dir), "statements_latest", raw.quarterly_statements(spark, data_dir),
        ["Bank", "Quarter"], "Filed_At", hash_bucket("Bank"),
    )
    return table


def current_loan_book(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, buckets: int = 64
) -> DataFrame:
    """Merge loan records into the current loan book keyed by Loan_Id.

    The book is stored in ``buckets`` hash buckets of Loan_Id; a merge rewrites
    only the buckets its batch touches, so a larger book wants more buckets to
    keep each rewrite unit small. A book keeps the count that it began with.
    """
    table, _ = merge_latest(
        store or TableStore.for_feed(spark, data_dir), "current_loan_book", raw.loan_book(spark, data_dir),
        ["Loan_Id"], "Updated_At", hash_bucket("Loan_Id", buckets),
    )
    return table


def price_feed_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream the share-price file of ``data_dir`` into a latest-record price table; a later run goes on from there."""
    return feeds.price_feed_stream(
        spark, data_dir, store or TableStore.for_feed(spark, data_dir), glob="share_prices.parquet"
    )


def loan_status_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream the loan-book file of ``data_dir`` into a current book and its NPA counts; a later run goes on from there."""
    return feeds.loan_status_stream(
        spark, data_dir, store or TableStore.for_feed(spark, data_dir), glob="loan_book.parquet"
    )


def incremental_kpi_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream the statements file of ``data_dir`` into the quarterly KPI table; a later run goes on from there."""
    return feeds.incremental_kpi_refresh(
        spark, data_dir, store or TableStore.for_feed(spark, data_dir), glob="quarterly_statements.parquet"
    )


def csv_round_trip(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Export the statements as headed CSV and read them back with the declared schema."""
    path = _store(spark, store).new_path("csv", "quarterly_statements_export")
    write_csv(raw.quarterly_statements(spark, data_dir), path)
    return read_csv(spark, path, QUARTERLY_STATEMENTS)


def load_audit_of(spark: SparkSession, store: TableStore) -> DataFrame:
    """The cleaning jobs' tables and view, with the row count of each base table."""
    rows = []
    for name in ("stock_prices", "quarterly_financials", "loan_portfolio"):
        n = store.load(name).agg(F.count(F.lit(1)).cast("long").alias("n"))
        rows.append(n.select(F.lit(name).alias("name"), F.lit("table").alias("kind"), "n"))
    view = spark.createDataFrame([("bank_summary", "view")], "name string, kind string").select(
        "name", "kind", F.lit(None).cast("long").alias("n")
    )
    listed = {t.name.lower() for t in spark.catalog.listTables()}
    missing = {"stock_prices", "quarterly_financials", "loan_portfolio", "bank_summary"} - listed
    if missing:
        raise RuntimeError(f"objects not registered: {sorted(missing)}")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.unionByName(view)


def load_audit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the cleaning jobs and the view, then list what they stored."""
    store = _store(spark, store)
    mk_prices = mk.clean_prices(mk.price_indicators(raw.share_prices(spark, data_dir)))
    store.save(mk_prices, "stock_prices", csv=True)
    store.save(fin.clean_financials(raw.quarterly_statements(spark, data_dir)), "quarterly_financials", csv=True)
    store.save(ln.clean_loans(raw.loan_book(spark, data_dir)), "loan_portfolio", csv=True)
    financial_jobs.register_bank_summary(spark)
    return load_audit_of(spark, store)


NIGHTLY_TABLES = [
    "stock_prices",
    "quarterly_financials",
    "loan_portfolio",
    "kpi_financials",
    "kpi_stock_performance",
    "kpi_loan_summary",
    "kpi_loan_by_type",
    "bank_scorecard",
    "forecasts",
]


def nightly_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every stored table from the raw inputs in dependency order.

    Each step reads the tables the earlier steps stored, so a shared input is
    computed once; every table is replaced whole, so a run stopped part-way
    and started again ends with the same tables. Returns each stored table's
    row count.
    """
    store = _store(spark, store)
    indicators = store.save(mk.price_indicators(raw.share_prices(spark, data_dir)), "price_indicators")
    prices = store.save(mk.clean_prices(indicators), "stock_prices", csv=True)
    financials = store.save(
        fin.clean_financials(raw.quarterly_statements(spark, data_dir)), "quarterly_financials", csv=True
    )
    loans = store.save(ln.clean_loans(raw.loan_book(spark, data_dir)), "loan_portfolio", csv=True)
    financial_jobs.register_bank_summary(spark)
    kpis = store.save(fin.kpi_financials(financials), "kpi_financials", csv=True)
    store.save(mk.yearly_market_kpis(prices), "kpi_stock_performance", csv=True)
    loan_kpis = store.save(ln.kpi_loan_summary(loans), "kpi_loan_summary", csv=True)
    store.save(ln.kpi_loan_by_type(loans), "kpi_loan_by_type")
    store.save(score.bank_scorecard(kpis, loan_kpis), "bank_scorecard", csv=True)
    store.save(fc.forecasts(kpis), "forecasts", csv=True)
    counts = [
        store.load(name).agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(name).alias("name"), "n")
        for name in NIGHTLY_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The latest record per (Bank, Date) of the feed, all columns as delivered.
UPSERT_SHARE_PRICES_SQL = """
SELECT * FROM share_prices
QUALIFY row_number() OVER (PARTITION BY Bank, Date ORDER BY Received_At DESC) = 1
"""

# The latest filing per (Bank, Quarter), all columns as filed.
UPSERT_STATEMENTS_SQL = """
SELECT * FROM quarterly_statements
QUALIFY row_number() OVER (PARTITION BY Bank, Quarter ORDER BY Filed_At DESC) = 1
"""

# The latest version of each loan.
CURRENT_LOAN_BOOK_SQL = """
SELECT * FROM loan_book
QUALIFY row_number() OVER (PARTITION BY Loan_Id ORDER BY Updated_At DESC) = 1
"""

# Per-bank loan and NPA counts over the current loan book.
LOAN_STATUS_STREAM_SQL = f"""
WITH c AS ({CURRENT_LOAN_BOOK_SQL})
SELECT Bank, CAST(count(*) AS BIGINT) AS Loans, CAST(count(*) FILTER (WHERE Is_NPA = 1) AS BIGINT) AS NPA_Count,
  CAST(sum(Is_NPA) AS DOUBLE) / count(Is_NPA) * 100 AS NPA_Rate_Pct
FROM c GROUP BY Bank
"""

# Statements read back from CSV: the statements as stored.
CSV_ROUND_TRIP_SQL = "SELECT * FROM quarterly_statements"


def _count_sql(parts: list[tuple[str, str]], kind: bool) -> str:
    tag = ", 'table' AS kind" if kind else ""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS name{tag}, CAST(count(*) AS BIGINT) AS n FROM ({sql}) t" for name, sql in parts
    )


# The cleaning jobs' tables with their row counts, and the summary view.
LOAD_AUDIT_SQL = _count_sql(
    [
        ("stock_prices", market_jobs.CLEAN_PRICES_SQL),
        ("quarterly_financials", financial_jobs.CLEAN_FINANCIALS_SQL),
        ("loan_portfolio", loan_jobs.CLEAN_LOANS_SQL),
    ],
    kind=True,
) + "\nUNION ALL\nSELECT 'bank_summary', 'view', CAST(NULL AS BIGINT)"

# Every stored table of the nightly refresh with the row count of the job that writes it.
NIGHTLY_REFRESH_SQL = _count_sql(
    [
        ("stock_prices", market_jobs.CLEAN_PRICES_SQL),
        ("quarterly_financials", financial_jobs.CLEAN_FINANCIALS_SQL),
        ("loan_portfolio", loan_jobs.CLEAN_LOANS_SQL),
        ("kpi_financials", financial_jobs.KPI_FINANCIALS_SQL),
        ("kpi_stock_performance", market_jobs.KPI_STOCK_PERFORMANCE_SQL),
        ("kpi_loan_summary", loan_jobs.KPI_LOAN_SUMMARY_SQL),
        ("kpi_loan_by_type", loan_jobs.KPI_LOAN_BY_TYPE_SQL),
        ("bank_scorecard", scorecard_jobs.BANK_SCORECARD_SQL),
        ("forecasts", forecast_jobs.FORECASTS_SQL),
    ],
    kind=False,
)
