"""Loan schedules, allowance movements, value at risk, plan variance, default scores and submissions.

All banks, loans and figures are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bankwatch.operators import credit, default_model
from bankwatch.operators import market as mk
from bankwatch.operators import scenarios as sc
from bankwatch.plans import risk_jobs, scorecard_jobs, submission_jobs
from bankwatch.schemas import LOAN_ASSESSMENTS, LOAN_BOOK, SHARE_PRICES
from bankwatch.sources import raw
from bankwatch.testing import assert_same_rows, spark_rows

day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
time = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def loan(number, amount=1200.0, rate=12.0, issued=dt.date(2023, 10, 31), tenor=1, bank="Alpha", at=0, npa=0):
    return (number, bank, "Mortgage", amount, rate, issued, tenor, "Current", npa, "UK", time(at))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_instalments_by_year(spark):
    loans = [
        loan(1), loan(1, amount=9e9, at=-1), loan(1), loan(2),
        loan(3, tenor=0), loan(4, tenor=None), loan(5, issued=None), loan(6, rate=30.0), loan(7, amount=float("nan")),
    ]
    out = {r.Year: r for r in credit.maturity_ladder(spark.createDataFrame(loans, LOAN_BOOK)).collect()}
    owed, due = 1200.0, 1200.0 * 0.01 / (1 - 1.01**-12)
    expected = {2023: [0, 0.0, 0.0], 2024: [0, 0.0, 0.0]}
    for k in range(1, 13):
        year = expected[2023 if k <= 2 else 2024]
        interest = owed * 0.01
        owed -= due - interest
        for i, v in enumerate((2, 2 * (due - interest) / 1e6, 2 * interest / 1e6)):
            year[i] += v
    assert out.keys() == expected.keys()
    for year, found in out.items():
        assert tuple(found)[2:] == pytest.approx(expected[year], rel=1e-9)


def test_very_long_loans_are_repaid(spark):
    out = credit.maturity_ladder(spark.createDataFrame([loan(1, rate=25.0, tenor=5000)], LOAN_BOOK))
    assert out.agg(F.sum("Principal_Mn"), F.sum("Instalments")).first() == (pytest.approx(1200 / 1e6), 60000)


def test_allowance_moves_by_month(spark):
    found = [
        (1, day(0), 1, 1e6, 0.5, None, 1.0), (1, day(0), 1, 1e6, 0.5, None, 1.0),
        (1, day(1), 1, 2e6, 0.5, None, 1.0),
        (1, day(40), 3, 2e6, None, None, 1.0),
        (1, day(70), 2, 2e6, None, None, 1.0),  # lacks a value: no stage, no loss
        (1, day(71), 9, 2e6, None, None, 1.0),
        (2, day(72), 3, 3e6, None, None, 1.0),
        (99, day(0), 3, 1e6, None, None, 1.0),
    ]
    out = credit.allowance_movement(
        spark.createDataFrame([loan(1), loan(2)], LOAN_BOOK), spark.createDataFrame(found, LOAN_ASSESSMENTS)
    )
    assert rows(out) == [
        ("Alpha", dt.date(2024, 1, 1), 0.0, 0.5, 0.0, 0.5, 1.0),
        ("Alpha", dt.date(2024, 2, 1), 1.0, 0.0, 1.0, 0.0, 2.0),
        ("Alpha", dt.date(2024, 3, 1), 2.0, 3.0, -2.0, 0.0, 3.0),
    ]


def test_last_closing_value_is_the_allowance(spark, data_root, store):
    data_dir = os.path.join(data_root, "odd")
    moved = risk_jobs.allowance_movement(spark, data_dir, store)
    last = {r[0]: r[1] for r in moved.groupBy("Bank").agg(F.max_by("Closing_Mn", "Month")).collect()}
    total = risk_jobs.loan_loss_allowance(spark, data_dir, store).groupBy("Bank").agg(F.sum("Allowance_Mn"))
    assert last == {r[0]: pytest.approx(r[1] or 0.0, abs=1e-9) for r in total.collect() if r[0] in last}


def test_exceptions_of_value_at_risk(spark):
    price = lambda n, change, close=1.0: (day(n), "Alpha", "ALP", 1.0, 1.0, 1.0, close, 1, change, time(n))
    # Window of 4, second lowest: days 4 to 7 are tested.
    changes = [-0.2, -0.1, -0.2, 0.0, -0.2, -0.3, None, -0.25, 0.1]
    feed = [price(n, c) for n, c in enumerate(changes)] + [price(20, -0.9, close=-1.0)]
    out = mk.var_backtest(spark.createDataFrame(feed, SHARE_PRICES), window=4, rank=2)
    # -0.2 equals its value at risk, -0.3 lies 0.1 below, -0.25 lies 0.05 below.
    assert rows(out) == [("Alpha", 2024, 4, 2, pytest.approx(10.0), "green")]


def test_plan_against_actuals(spark):
    schema = "Bank string, Year int, Quarter int, Revenue_Bn double, Operating_Cost_Bn double, Net_Income_Bn double"
    planned = [("Alpha", 2024, 1, 10.0, 0.0, -2.0), ("Alpha", 2024, 2, 10.0, 1.0, None), ("Alpha", 2024, 3, 20.0, 1.0, 1.0)]
    actual = [("Alpha", 2024, 1, 11.0, 1.0, -1.0), ("Alpha", 2024, 3, 20.0, 1.0, 1.0), ("Beta", 2024, 1, 1.0, 1.0, 1.0)]
    out = sc.plan_variance(spark.createDataFrame(planned, schema), spark.createDataFrame(actual, schema))
    found = {(r.Bank, r.Quarter, r.Measure): tuple(r)[4:] for r in out.collect()}
    assert len(found) == 12
    assert found["Alpha", 1, "Revenue_Bn"] == (10.0, 11.0, 1.0, 10.0, 10.0)
    assert found["Alpha", 1, "Operating_Cost_Bn"] == (0.0, 1.0, 1.0, None, None)
    assert found["Alpha", 1, "Net_Income_Bn"] == (-2.0, -1.0, 1.0, 50.0, 50.0)
    assert found["Alpha", 2, "Revenue_Bn"] == (10.0, None, None, None, 10.0)
    assert found["Alpha", 3, "Revenue_Bn"] == (20.0, 20.0, 0.0, 0.0, pytest.approx(100 / 30))
    assert found["Beta", 1, "Revenue_Bn"] == (None, 1.0, None, None, None)


def test_default_scores(spark, data_root, store):
    data_dir = os.path.join(data_root, "sf0.01")
    scores = risk_jobs.loan_default_scores(spark, data_dir, store).cache()
    terms = default_model.loan_terms(risk_jobs.latest_record(raw.loan_book(spark, data_dir), ["Loan_Id"], "Updated_At"))
    assert scores.count() == terms.count() == scores.where("PD BETWEEN 0 AND 1").select("Loan_Id").distinct().count()
    known = terms.drop("Bank").where("outcome IS NOT NULL").join(scores, "Loan_Id")
    for group in (f"{g}_text" for g in default_model.GROUPS):
        for r in known.groupBy(group).agg(F.count("*").alias("n"), F.avg("PD").alias("pd"), F.avg("outcome").alias("bad")).collect():
            assert r.n < 1000 or abs(r.pd - r.bad) < 0.01, r
    new = risk_jobs.score_new_loans(spark.createDataFrame([loan(1, bank="Newcomer", amount=None)], LOAN_BOOK), store)
    assert 0 <= new.first().PD <= 1


def test_own_outcome_has_no_part_in_a_score(spark):
    def score(outcomes):
        book = [loan(i, amount=1000.0 * (i % 7 + 1), npa=n) for i, n in enumerate(outcomes)]
        terms = default_model.loan_terms(spark.createDataFrame(book, LOAN_BOOK))
        return {r.Loan_Id: r.PD for r in default_model.score_by_fold(terms, default_model.fit_default_models(terms)[1]).collect()}

    outcomes = [int(i % 3 == 0) for i in range(40)]
    assert score(outcomes)[5] == pytest.approx(score([*outcomes[:5], 1, *outcomes[6:]])[5], abs=1e-6)
    assert score([1]) == {0: None}
    assert score([None, None]) == {0: None, 1: None}
    assert score([1, None])[1] == 1.0


def test_submission_as_of_a_date(spark, data_root, store):
    data_dir = os.path.join(data_root, "odd")
    last = dt.date(2100, 1, 1)
    late = submission_jobs.regulatory_submission(spark, data_dir, store, last)
    reports = ["executive_summary", "scorecard", "capital_adequacy", "asset_quality", "loan_portfolio"]
    cells = None
    for name in reports:
        table = getattr(scorecard_jobs, f"report_{name}")(spark, data_dir)
        part = submission_jobs.report_cells(table, f"report_{name}", "metric" if "metric" in table.columns else "Institution")
        cells = part if cells is None else cells.union(part)
    assert_same_rows(spark_rows(late), spark_rows(cells))
    before = rows(submission_jobs.regulatory_submission(spark, data_dir, store))
    assert before != rows(late)
    assert rows(store.load("regulatory_submission_2024_12_31")) == before
    assert rows(store.load("regulatory_submission_2100_01_01")) == rows(late)
    assert store.load("submission_revenue_outlook_2024_12_31").count() > 0


def test_records_of_the_last_day_count(spark):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, utc(2024, 12, 31, 23, 59, 59)), (2, utc(2025, 1, 1))], "id int, at timestamp")
    assert [r.id for r in submission_jobs.known_by(feed, "at", dt.date(2024, 12, 31)).collect()] == [1]
