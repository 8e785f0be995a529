"""Merge laws and stream restarts on the smallest tables, split into batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bankwatch.operators.merge import hash_bucket, merge_latest, month_of
from bankwatch.operators.records import latest_record
from bankwatch.sources import raw
from bankwatch.sources.store import TableStore
from bankwatch.streaming import feeds
from bankwatch.testing import assert_same_rows, spark_rows


def batches_of(df, n):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(n)]


def test_price_merge_laws(spark, data_root):
    feed = raw.share_prices(spark, os.path.join(data_root, "sf0.001"))
    expected = spark_rows(latest_record(feed, ["Bank", "Date"], "Received_At"))
    parts = batches_of(feed, 3)
    for order in ([0, 1, 2], [2, 0, 1]):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for i in order + [order[0]]:
            table, _ = merge_latest(store, "p", parts[i], ["Bank", "Date"], "Received_At", month_of("Date"))
        assert_same_rows(spark_rows(table), expected)


def test_loan_merge_never_lets_older_version_win(spark, data_root):
    book = raw.loan_book(spark, os.path.join(data_root, "sf0.001"))
    newest_first = book.orderBy(F.desc("Updated_At"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    parts = batches_of(newest_first, 2)
    for p in parts:
        table, _ = merge_latest(store, "book", p, ["Loan_Id"], "Updated_At", hash_bucket("Loan_Id", buckets=8))
    expected = spark_rows(latest_record(book, ["Loan_Id"], "Updated_At"))
    assert_same_rows(spark_rows(table), expected)
    assert table.count() == book.select("Loan_Id").distinct().count()


def _land(df, folder, n):
    for i, part in enumerate(batches_of(df, n)):
        part.coalesce(1).write.parquet(f"{folder}/batch={i:03d}")


def test_loan_stream_restart_counts_once(spark, data_root):
    book = raw.loan_book(spark, os.path.join(data_root, "sf0.001"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{scratch}/landing"
    parts = batches_of(book, 4)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/b{i}")
    store = TableStore(spark, f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    src = f"{landing}/*"
    feeds.loan_status_stream(spark, src, store, checkpoint=ckpt)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{landing}/b{i}")
    out = feeds.loan_status_stream(spark, src, store, checkpoint=ckpt)
    feeds.loan_status_stream(spark, src, store, checkpoint=ckpt)
    current = latest_record(book, ["Loan_Id"], "Updated_At")
    expected = current.groupBy("Bank").agg(
        F.count(F.lit(1)).cast("long").alias("Loans"),
        F.count_if(F.col("Is_NPA") == 1).cast("long").alias("NPA_Count"),
        (F.avg(F.col("Is_NPA").cast("double")) * 100).alias("NPA_Rate_Pct"),
    )
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_incremental_kpis_follow_restatements(spark, data_root):
    from bankwatch.operators import financials as fin

    stmts = raw.quarterly_statements(spark, os.path.join(data_root, "sf0.001"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_time = stmts.withColumn("_late", F.col("Filed_At") > F.lit("2022-06-30").cast("timestamp"))
    store = TableStore(spark, f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    by_time.where(~F.col("_late")).drop("_late").coalesce(1).write.parquet(f"{scratch}/land/a")
    early = feeds.incremental_kpi_refresh(spark, f"{scratch}/land/*", store, checkpoint=ckpt)
    early_expected = fin.kpi_financials(fin.clean_financials(by_time.where(~F.col("_late")).drop("_late")))
    assert_same_rows(spark_rows(early), spark_rows(early_expected))
    by_time.where(F.col("_late")).drop("_late").coalesce(1).write.parquet(f"{scratch}/land/b")
    out = feeds.incremental_kpi_refresh(spark, f"{scratch}/land/*", store, checkpoint=ckpt)
    assert_same_rows(spark_rows(out), spark_rows(fin.kpi_financials(fin.clean_financials(stmts))))


@pytest.mark.parametrize("max_files", [None, 1])
def test_price_stream_restart_with_resent_records(spark, data_root, max_files):
    feed = raw.share_prices(spark, os.path.join(data_root, "odd"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{scratch}/landing"
    parts = batches_of(feed, 3)
    parts[0].coalesce(1).write.parquet(f"{landing}/b0")
    store = TableStore(spark, f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    feeds.price_feed_stream(spark, f"{landing}/*", store, checkpoint=ckpt, max_files=max_files)
    parts[1].coalesce(1).write.parquet(f"{landing}/b1")
    parts[2].coalesce(1).write.parquet(f"{landing}/b2")
    # Re-sent copies of the first delivery arrive after everything else.
    parts[0].coalesce(1).write.parquet(f"{landing}/b3")
    out = feeds.price_feed_stream(spark, f"{landing}/*", store, checkpoint=ckpt, max_files=max_files)
    out = feeds.price_feed_stream(spark, f"{landing}/*", store, checkpoint=ckpt, max_files=max_files)
    expected = spark_rows(latest_record(feed, ["Bank", "Date"], "Received_At"))
    assert_same_rows(spark_rows(out), expected)


def test_ticker_extracts_drop_tickers_no_longer_in_the_feed(spark, data_root, store):
    from bankwatch.plans.market_jobs import read_ticker_extracts, write_ticker_extracts

    feed = raw.share_prices(spark, os.path.join(data_root, "sf0.001"))
    tickers = sorted(r[0] for r in feed.select("Ticker").distinct().collect())
    found = []
    for df in (feed, feed.where(F.col("Ticker") != tickers[0])):
        path = store.new_path("extracts", "t")
        write_ticker_extracts(df, path)
        found.append(read_ticker_extracts(spark, path))
    seen = [{r[0] for r in df.select("Ticker").distinct().collect()} for df in found]
    assert seen == [set(tickers), set(tickers[1:])]


def test_catalog_table_sees_every_merged_partition(spark, data_root):
    feed = raw.share_prices(spark, os.path.join(data_root, "sf0.001"))
    first_year = feed.agg(F.min(F.year("Date"))).first()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    merge_latest(store, "prices_by_year", feed.where(F.year("Date") == first_year), ["Bank", "Date"],
                 "Received_At", month_of("Date"))
    # The second batch adds partitions (later years) the table did not have.
    merge_latest(store, "prices_by_year", feed.where(F.year("Date") > first_year), ["Bank", "Date"],
                 "Received_At", month_of("Date"))
    expected = spark_rows(latest_record(feed, ["Bank", "Date"], "Received_At"))
    assert_same_rows(spark_rows(spark.table("prices_by_year").select(*feed.columns)), expected)


def test_current_loan_book_with_fewer_buckets(spark, data_root):
    from bankwatch.operators.merge import PART
    from bankwatch.plans import refresh_jobs

    data_dir = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refresh_jobs.current_loan_book(spark, data_dir, store, buckets=8)
    # The table keeps the number of buckets it began with.
    book = refresh_jobs.current_loan_book(spark, data_dir, store)
    expected = spark_rows(latest_record(raw.loan_book(spark, data_dir), ["Loan_Id"], "Updated_At"))
    assert_same_rows(spark_rows(book), expected)
    parts = store.load("current_loan_book").select(PART).distinct().count()
    assert 0 < parts <= 8


@pytest.mark.parametrize("table, job", [
    ("quarterly_statements", "incremental_kpi_refresh"),
    ("loan_book", "loan_status_stream"),
    ("share_prices", "price_feed_stream"),
])
def test_streams_read_tables_of_several_files(spark, data_root, table, job):
    from bankwatch.plans import refresh_jobs

    data_dir, scratch = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.read_input(spark, data_dir, table).repartition(3).write.parquet(f"{scratch}/in/{table}.parquet")
    stream = getattr(refresh_jobs, job)
    one, several = (stream(spark, d, TableStore(spark, f"{scratch}/{n}")) for n, d in (("a", data_dir), ("b", f"{scratch}/in")))
    found = spark_rows(several)
    assert len(found)
    assert_same_rows(found, spark_rows(one))
