"""Stored tables stay readable while replaced; totals, ranges and texts at their limits.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankwatch.operators import loans, scenarios
from bankwatch.operators.merge import merge_latest, month_of
from bankwatch.schemas import LOAN_BOOK, QUARTERLY_STATEMENTS, SHARE_PRICES
from bankwatch.sources.store import read_csv, write_csv
from bankwatch.streaming import feeds


def test_result_outlives_replacement(spark, store):
    first = store.save(spark.range(3).toDF("n"), "t")
    store.save(spark.range(5).toDF("n"), "t")
    assert first.count() == 3
    assert store.load("t").count() == 5
    assert spark.table("t").count() == 5


def test_failed_write_leaves_the_table(spark, store):
    store.save(spark.range(3).toDF("n"), "t")
    with pytest.raises(Exception):
        store.save(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("n")), "t")
    assert store.load("t").count() == 3


def test_loan_total_beyond_64_bits(spark):
    rows = [(i, "Bank", "Mortgage", 5e16, 5.0, dt.date(2020, 1, 1), 10, "Current", 0, "UK", dt.datetime(2024, 1, 1)) for i in range(4)]
    kpis = loans.kpi_loan_summary(loans.clean_loans(spark.createDataFrame(rows, LOAN_BOOK))).first()
    assert 2e11 == pytest.approx(next(v for k, v in kpis.asDict().items() if k.endswith("_Mn")))


def test_reversed_range_has_no_days(spark):
    banks = spark.createDataFrame([("Bank",)], "Bank string")
    start, end = dt.date(2024, 5, 10), dt.date(2023, 1, 1)
    assert scenarios.business_day_spine(banks, start, end).count() == 0
    assert scenarios.quarter_end_spine(banks, start, end).count() == 0


def test_csv_keeps_every_text(spark, store):
    texts = [" UK ", "Asia\t", "", None, "two\nlines", "two\r\nlines", "\n", '"', 'a "b"', "\\N", "\\", "a\\", '\\"', "a,b", "null", "#"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, a string")
    first = store.new_path("csv", "t")
    write_csv(df, first)
    back = read_csv(spark, first, df.schema)
    # A later export leaves the first one alone.
    write_csv(df.limit(1), store.new_path("csv", "t"))
    assert [r.a for r in back.orderBy("n").collect()] == texts


def prices(*rows):
    """Made-up price records: bank, day of May 2024 (or later), close and day of arrival."""
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(days=n - 1)
    return [(day(d), b, b[:3], 1.0, 1.0, 1.0, c, 1, 0.0, dt.datetime(2024, 9, 1) + dt.timedelta(days=at)) for b, d, c, at in rows]


def merge_prices(spark, store, *rows):
    batch = spark.createDataFrame(prices(*rows), SHARE_PRICES)
    return merge_latest(store, "p", batch, ["Bank", "Date"], "Received_At", month_of("Date"))[0]


def closes(df):
    return {(r.Bank, r.Date.month, r.Close) for r in df.collect()}


def test_result_outlives_merges_into_its_partitions(spark, store):
    first = merge_prices(spark, store, ("Alpha", 1, 10.0, 1), ("Alpha", 40, 11.0, 1))
    second = merge_prices(spark, store, ("Alpha", 1, 12.0, 2), ("Beta", 2, 5.0, 1))
    merge_prices(spark, store, ("Alpha", 1, 9.0, 0))  # older than what is there
    assert closes(first) == {("Alpha", 5, 10.0), ("Alpha", 6, 11.0)}
    assert closes(second) == closes(store.load("p")) == closes(spark.table("p"))
    assert closes(second) == {("Alpha", 5, 12.0), ("Alpha", 6, 11.0), ("Beta", 5, 5.0)}
    june = [e.parts["202406"] for e in store.editions("p")]
    assert len(june) == 3 and len(set(june)) == 1  # written once, shared by all editions


def test_merge_that_stops_before_publishing_changes_nothing(spark, store, monkeypatch):
    merge_prices(spark, store, ("Alpha", 1, 10.0, 1))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(type(store), "publish", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        merge_prices(spark, store, ("Alpha", 1, 12.0, 2))
    assert closes(store.load("p")) == {("Alpha", 5, 10.0)}
    merge_prices(spark, store, ("Alpha", 1, 12.0, 2))
    assert closes(store.load("p")) == {("Alpha", 5, 12.0)}


def test_of_two_writers_one_publishes(spark, store):
    store.save(spark.range(3).toDF("n"), "t")
    before = store.current("t")
    one, two = (store.write(spark.range(k).toDF("n"), "t") for k in (4, 5))
    store.publish("t", spark.range(1).toDF("n").schema, one, before=before)
    with pytest.raises(Exception, match="exist"):
        store.publish("t", spark.range(1).toDF("n").schema, two, before=before)
    assert store.load("t").count() == 4


def test_tables_of_others_are_left_alone(spark, store):
    spark.sql("CREATE TABLE own_notes (n int) USING parquet")
    with pytest.raises(ValueError, match="own_notes"):
        store.save(spark.range(3).toDF("n"), "own_notes")
    assert spark.table("own_notes").count() == 0


def test_expiry_keeps_shared_folders_and_the_current_edition(spark, store):
    old = store.save(spark.range(2).toDF("n"), "t", dated=dt.date(2020, 1, 1))
    store.save(spark.range(3).toDF("n"), "t", dated=dt.date(2023, 1, 1))
    store.save(spark.range(4).toDF("n"), "t", dated=dt.date(2024, 1, 1))
    other = store.save(spark.range(7).toDF("n"), "u", dated=dt.date(2000, 1, 1))
    for _ in range(2):
        assert [e.dated for e in store.expire("t", 400)] == ["2023-01-01", "2024-01-01"]
    with pytest.raises(Exception):
        old.collect()
    assert len(store.expire("t", 0)) == 1 and store.load("t").count() == 4 and other.count() == 7
    merge_prices(spark, store, ("Alpha", 1, 10.0, 1), ("Alpha", 40, 11.0, 1))
    merge_prices(spark, store, ("Alpha", 1, 12.0, 2))
    assert len(store.expire("p", -1)) == 1
    assert closes(store.load("p")) == {("Alpha", 5, 12.0), ("Alpha", 6, 11.0)}


def test_second_stream_run_reads_nothing_new(spark, store, tmp_path, monkeypatch):
    landing = str(tmp_path)
    land = lambda *rows: spark.createDataFrame(prices(*rows), SHARE_PRICES).write.mode("append").parquet(landing)
    land(("Alpha", 1, 10.0, 1), ("Beta", 1, 5.0, 1))
    feeds.price_feed_stream(spark, landing, store)
    seen, whole = [], merge_latest
    monkeypatch.setattr(feeds, "merge_latest", lambda s, n, batch, *a: seen.append(batch.count()) or whole(s, n, batch, *a))
    feeds.price_feed_stream(spark, landing, store)
    assert seen == []
    land(("Alpha", 1, 12.0, 2))
    out = feeds.price_feed_stream(spark, landing, store)
    assert seen == [1] and closes(out) == {("Alpha", 5, 12.0), ("Beta", 5, 5.0)}


def test_filing_restated_with_a_gap_leaves_the_kpi_table(spark, store):
    filing = lambda revenue, at: ("2024-Q1", dt.date(2024, 3, 31), "Alpha", revenue, 1.0, 1.0, 50.0, 1.0, 9.0, 12.0, dt.datetime(2024, 5, at))
    for revenue, at, rows in ((3.0, 1, 1), (None, 2, 0), (4.0, 3, 1)):
        feeds.apply_statement_batch(store, spark.createDataFrame([filing(revenue, at)], QUARTERLY_STATEMENTS))
        assert store.load("kpi_financials").count() == rows
