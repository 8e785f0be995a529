"""Risk operators on rows worked out by hand. All banks, loans and prices are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankwatch.operators import credit, quality
from bankwatch.operators import financials as fin
from bankwatch.operators import forecast as fc
from bankwatch.operators import market as mk
from bankwatch.operators.loans import clean_loans, kpi_loan_summary
from bankwatch.operators.records import latest_record
from bankwatch.plans import risk_jobs
from bankwatch.schemas import LOAN_ASSESSMENTS, LOAN_BOOK, LOAN_STRESS, QUARTERLY_STATEMENTS, SHARE_PRICES
from bankwatch.sources import raw
from bankwatch.testing import assert_same_rows, spark_rows, sql_frame

NAN = float("nan")
day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
time = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def loan(number, bank="Alpha", status="Current", at=0, amount=1e6, npa=0, kind="Mortgage", region="UK"):
    return (number, bank, kind, amount, 5.0, day(0), 10, status, npa, region, time(at))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_allowance_by_stage(spark):
    loans = [loan(i) for i in range(1, 9)] + [loan(1, at=-5, bank="Beta"), loan(9, "Beta"), loan(1)]
    found = [
        (1, day(31), 1, 2e6, 0.01, 0.5, 0.5),
        (2, day(31), 2, 1e6, None, 0.2, 0.5),  # stage 2 does not need the yearly probability
        (3, day(31), 3, 1e6, None, NAN, 0.25),
        (4, day(31), 3, 1e6, 0.1, 0.1, 0.5), (4, day(60), 1, 1e6, None, 0.1, 0.5),  # the later one lacks a value
        (5, day(31), 4, 1e6, 0.1, 0.1, 0.5),
        (6, day(31), 1, NAN, 0.1, 0.1, 0.5),
        (7, day(31), 1, 0.0, 0.1, 0.1, 0.5),
        (99, day(31), 1, 1e6, 0.1, 0.1, 0.5),  # not in the book
        (1, day(31), 1, 2e6, 0.01, 0.5, 0.5),
    ]
    out = credit.loss_allowance(spark.createDataFrame(loans, LOAN_BOOK), spark.createDataFrame(found, LOAN_ASSESSMENTS))
    assert rows(out) == [
        ("Alpha", 1, 2, 2.0, 0.01, 0.5),
        ("Alpha", 2, 1, 1.0, 0.1, 10.0),
        ("Alpha", 3, 1, 1.0, 0.25, 25.0),
        ("Alpha", None, 4, None, None, None),
        ("Beta", None, 1, None, None, None),
    ]
    no_exposure = [f for f in found if f[0] == 7]
    zero = credit.loss_allowance(
        spark.createDataFrame([loan(7)], LOAN_BOOK), spark.createDataFrame(no_exposure, LOAN_ASSESSMENTS)
    )
    assert rows(zero) == [("Alpha", 1, 1, 0.0, 0.0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_allowance_of_the_loan_book(spark, data_root, store, folder):
    data_dir = os.path.join(data_root, folder)
    out = risk_jobs.loan_loss_allowance(spark, data_dir, store)
    expected = {(r[0], r[1]): r[2:] for r in sql_frame(risk_jobs.LOAN_LOSS_ALLOWANCE_SQL, data_dir).itertuples(index=False, name=None)}
    found = {(r.Bank, r.Stage): tuple(r)[2:] for r in out.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == (pytest.approx(v, rel=1e-9) if k[1] else v) for k, v in expected.items())
    assert out.agg(F.sum("Loans")).first()[0] == raw.loan_book(spark, data_dir).select("Loan_Id").distinct().count()


def test_moves_between_statuses(spark):
    loans = [
        loan(1, at=3, status="30-DAY dpd "), loan(1, at=1), loan(1, at=3, status="30-DAY dpd "),
        loan(1, at=9, status=" written off", amount=NAN, bank="Beta"),
        loan(2, at=1), loan(2, at=2, amount=3e6), loan(3, at=1), loan(3, at=2, status="90+ DPD", amount=-5.0),
        loan(4, at=1, status=None), loan(4, at=2, status="repaid"), loan(5),
    ]
    third = 1 / 3 * 100.0
    expected = [
        ("Alpha", "Current", "30-day DPD", 1, third, 1.0),
        ("Alpha", "Current", "90+ DPD", 1, third, 0.0),
        ("Alpha", "Current", "Current", 1, third, 3.0),
        ("Alpha", "Unknown", "Unknown", 1, 100.0, 1.0),
        ("Beta", "30-day DPD", "Written Off", 1, 100.0, 0.0),
    ]
    for order in (loans, loans[::-1]):
        assert rows(credit.status_migration(spark.createDataFrame(order, LOAN_BOOK))) == expected


def test_stressed_loans(spark):
    loans = clean_loans(spark.createDataFrame(
        [loan(1, npa=1), loan(2), loan(3, npa=1, region=None), loan(4, npa=None), loan(5, "Beta", npa=None), loan(6, "Beta", npa=1, kind="Auto Loan")],
        LOAN_BOOK,
    ))
    stress = [("mild", "Mortgage", "UK", 1.0), ("hard", "Mortgage", "UK", 2.5), ("hard", "Mortgage", "US", 9.0)]
    out = {(r.Scenario, r.Bank): r for r in credit.stressed_loan_kpis(loans, spark.createDataFrame(stress, LOAN_STRESS)).collect()}
    assert len(out) == 4
    assert (out["hard", "Alpha"].NPA_Count, out["hard", "Alpha"].NPA_Rate_Pct) == (3.5, 116.67)
    for plain in kpi_loan_summary(loans).collect():
        for scenario in ("mild", "hard") if plain.Bank == "Beta" else ("mild",):
            assert tuple(out[scenario, plain.Bank])[1:] == tuple(plain)


def test_worst_days_and_beta(spark):
    price = lambda bank, n, change, close=1.0: (day(n), bank, bank[:3], 1.0, 1.0, 1.0, close, 1, change, time(n))
    feed = [price("Alpha", n, c) for n, c in enumerate([0.1, -0.3, 0.2, -0.1])]
    feed += [price("Beta", n, c) for n, c in enumerate([0.3, 0.1, -0.4, 0.1])]
    # Sector: 0.2, -0.1, -0.1, 0.0. With half of the days, the second and the third are worst.
    feed += [price("Gamma", 1, -0.1), price("Gamma", 0, 5.0, close=0.0), price("Alpha", 400, 0.1)]
    out = {(r.Bank, r.Year): r for r in mk.systemic_risk(spark.createDataFrame(feed, SHARE_PRICES), tail=0.25).collect()}
    # One worst day: of the two equal ones the earlier.
    assert {k: r.Worst_Days for k, r in out.items()} == {("Alpha", 2024): 1, ("Beta", 2024): 1, ("Gamma", 2024): 1, ("Alpha", 2025): 1}
    assert out["Alpha", 2024].Tail_Return_Pct == pytest.approx(-30)
    own, sector = np.array([0.1, -0.3, 0.2, -0.1]), np.array([0.2, -0.1, -0.1, 0.0])
    assert out["Alpha", 2024].Sector_Beta == pytest.approx(np.cov(own, sector)[0, 1] / np.var(sector, ddof=1))
    assert out["Gamma", 2024].Sector_Beta is None and out["Alpha", 2025].Sector_Beta is None


def test_backtest_against_fits_of_every_past_quarter(spark, data_root):
    kpis = fin.kpi_financials(fin.clean_financials(raw.quarterly_statements(spark, os.path.join(data_root, "odd"))))
    tested = {}
    table = kpis.select("Bank", "Year", "Quarter", *fc.METRICS).toPandas()
    for bank, own in table.groupby("Bank"):
        own = own.sort_values(["Year", "Quarter"])
        quarter = (own["Year"] * 4 + own["Quarter"]).tolist()
        for metric in fc.METRICS:
            y = own[metric].to_numpy()
            for n in range(5, len(y) + 1):
                fit = np.polyfit(np.arange(n), y[:n], 2)
                for i in range(1, 5):
                    if quarter[n - 1] + i in quarter:
                        f, actual = np.polyval(fit, n + i), y[quarter.index(quarter[n - 1] + i)]
                        band = abs(f) * 0.03 * i
                        error = abs(actual - max(f, 0)) / max(abs(actual), 2.220446049250313e-16) * 100
                        tested.setdefault((bank, metric, i), []).append((error, 100 * (max(f - band, 0) <= actual <= f + band)))
    out = {tuple(r)[:3]: tuple(r)[3:] for r in fc.backtest(kpis, min_quarters=5).collect()}
    assert out.keys() == tested.keys() and len(out) > 50
    for key, (n, error, held) in out.items():
        assert n == len(tested[key])
        assert (error, held) == pytest.approx(tuple(np.mean(tested[key], axis=0)), rel=1e-6)


def filing(quarter, at, revenue=4.0, bank="Alpha", income=1.0):
    year, q = int(quarter[:4]), int(quarter[-1])
    end = dt.date(year + q // 4, q % 4 * 3 + 1, 1) - dt.timedelta(days=1)
    return (quarter, end, bank, revenue, 2.0, income, 50.0, 1.0, 9.0, 12.0, dt.datetime.combine(end, dt.time()) + dt.timedelta(days=at))


def write_feeds(spark, folder, statements=(), prices=(), loans=()):
    for name, rows, schema in (
        ("quarterly_statements", statements, QUARTERLY_STATEMENTS), ("share_prices", prices, SHARE_PRICES), ("loan_book", loans, LOAN_BOOK)
    ):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_restatement_changes_later_growth_too(spark, store, tmp_path):
    filings = [filing("2023-Q1", 9), filing("2023-Q1", 40, revenue=5.0), filing("2023-Q2", 9), filing("2023-Q3", 9),
               filing("2023-Q3", 20, income=None), filing("2023-Q1", 9, bank="Beta"), filing("2023-Q1", 9, bank="Beta")]
    out = risk_jobs.restatement_impact(spark, write_feeds(spark, tmp_path, filings), store)
    found = {(r.Quarter, r.Measure): (r.First_Value, r.Current_Value) for r in out.collect()}
    assert {r.Bank for r in out.collect()} == {"Alpha"}
    assert {k: v for k, v in found.items() if k[0] < 3} == {
        (1, "Revenue_Bn"): (4.0, 5.0), (1, "Profit_Margin_Pct"): (25.0, 20.0), (2, "Revenue_Growth_Pct"): (0.0, pytest.approx(-20.0)),
    }
    # The third quarter was restated with a gap and left the table.
    assert found[3, "Revenue_Bn"] == (4.0, None) and (3, "Revenue_YoY_Pct") not in found


def test_rejected_and_kept_records_are_all_records(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    prices, filings, loans = (f(spark, data_dir) for f in (raw.share_prices, raw.quarterly_statements, raw.loan_book))
    out = quality.rejected_records(prices, filings, loans).toPandas()
    distinct = lambda source, *keys: len(out[out["Source"] == source].drop_duplicates(list(keys)))
    latest = latest_record(prices, ["Bank", "Date"], "Received_At")
    assert distinct("share_prices", "Bank", "Record_Date") + mk.clean_prices(mk.price_indicators(prices)).count() == latest.count()
    assert distinct("quarterly_statements", "Bank", "Record_Date") + fin.clean_financials(filings).count() == fin.latest_filings(filings).count()
    left = loans.exceptAll(clean_loans(loans).select(loans.columns))
    faults = left.select(F.count(F.lit(1)), F.countDistinct("Loan_Id", "Updated_At")).first()
    assert distinct("loan_book", "Loan_Id", "Version_At") == faults[1]


def test_old_editions_expire(spark, store, tmp_path):
    filings = [filing("2019-Q1", 9), filing("2019-Q2", 9), filing("2021-Q1", 9), filing("2019-Q1", 1000, revenue=9.0), filing("2022-Q1", 9, bank="Beta")]
    data_dir = write_feeds(spark, tmp_path, filings)
    years = lambda df: [(r.Edition.year, r.n, r.Kept) for r in df.orderBy("Edition").collect()]
    for _ in range(2):  # a second run starts the history anew
        out = years(risk_jobs.expire_table_versions(spark, data_dir, store))
        assert out == [(2019, 2, False), (2020, 2, False), (2021, 3, True), (2022, 4, True)]
    expected = latest_record(raw.quarterly_statements(spark, data_dir), ["Bank", "Quarter"], "Filed_At")
    current = store.load(risk_jobs.STATEMENT_HISTORY).select(expected.columns)
    assert_same_rows(spark_rows(current), spark_rows(expected))
    assert [k for *_, k in years(risk_jobs.expire_table_versions(spark, data_dir, store, keep_days=0))] == [False] * 3 + [True]
