"""Operator tests on small hand-built rows, including odd ones (nulls, NaN,
repeats, restatements, gaps). All bank names and figures are made up."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.operators import forecast as fc
from bankwatch.operators import loans as ln
from bankwatch.operators import market as mk
from bankwatch.operators import scorecard as sc
from bankwatch.plans.financial_jobs import latest_quarter_of
from bankwatch.schemas import LOAN_BOOK, QUARTERLY_STATEMENTS, SHARE_PRICES

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def statement(q, bank="Alpha", rev=5.0, cost=3.0, ni=1.0, cti=60.0, npa=2.0, roe=10.0, cap=14.0, filed=TS):
    y, n = q.split("-Q")
    end = {1: (3, 31), 2: (6, 30), 3: (9, 30), 4: (12, 31)}[int(n)]
    return (q, dt.date(int(y), *end), bank, rev, cost, ni, cti, npa, roe, cap, filed)


def test_clean_financials_latest_filing_clamps_and_drops(spark):
    later = TS + dt.timedelta(days=30)
    rows = [
        statement("2020-Q1", rev=-1.0, npa=16.0, cap=7.0),
        statement("2020-Q2", cap=26.0),
        statement("2020-Q2", cap=26.0),
        statement("2020-Q3", rev=5.0),
        statement("2020-Q3", rev=6.0, filed=later),
        statement("2020-Q4", roe=float("nan")),
        statement("2021-Q1", roe=None),
        statement("2021-Q1", roe=1.0, filed=TS - dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, QUARTERLY_STATEMENTS)
    out = {(r.Year, r.Quarter): r for r in fin.clean_financials(df).collect()}
    assert set(out) == {(2020, 1), (2020, 2), (2020, 3)}
    q1 = out[(2020, 1)]
    assert (q1.Revenue_Bn, q1.NPA_Ratio_Pct, q1.Capital_Ratio_Pct, q1.Profit_Margin_Pct) == (0.0, 15.0, 8.0, None)
    assert q1.NPA_Health == "Stressed"
    assert out[(2020, 2)].Capital_Ratio_Pct == 25.0
    assert out[(2020, 3)].Revenue_Bn == 6.0
    assert out[(2020, 3)].Profit_Margin_Pct == 16.67


def test_kpi_growth_uses_previous_present_row(spark):
    rows = [
        statement("2019-Q1", rev=5.311, npa=3.351),
        statement("2019-Q2", rev=5.07, npa=3.696),
        statement("2019-Q4", rev=5.2, npa=3.7),
        statement("2020-Q1", rev=5.562, npa=3.6),
    ]
    df = fin.kpi_financials(fin.clean_financials(spark.createDataFrame(rows, QUARTERLY_STATEMENTS)))
    out = {(r.Year, r.Quarter): r for r in df.collect()}
    assert out[(2019, 1)].Revenue_Growth_Pct is None
    assert out[(2019, 2)].Revenue_Growth_Pct == (5.07 / 5.311 - 1) * 100
    assert out[(2019, 2)].NPA_QoQ_Change == 0.345 and out[(2019, 2)].NPA_Trend == "Worsening"
    assert out[(2019, 4)].Revenue_Growth_Pct == (5.2 / 5.07 - 1) * 100
    assert out[(2020, 1)].Revenue_YoY_Pct == (5.562 / 5.311 - 1) * 100
    assert out[(2019, 4)].Revenue_YoY_Pct is None
    assert out[(2019, 1)].NPA_Trend == "Stable"
    assert out[(2019, 1)].Capital_Buffer_Pct == 6.0 and out[(2019, 1)].Efficiency_Score == 40.0


def test_latest_quarter_default_and_independent_max(spark):
    rows = [statement("2019-Q3"), statement("2019-Q4"), statement("2020-Q2")]
    clean = fin.clean_financials(spark.createDataFrame(rows, QUARTERLY_STATEMENTS))
    got = latest_quarter_of(clean).collect()
    assert [(r.Year, r.Quarter) for r in got] == [(2020, 2)]
    assert latest_quarter_of(clean, independent_max=True).count() == 0


def price_rows(n, bank="Alpha", start=dt.date(2020, 1, 1), close=lambda i: 100.0 + i, ret=lambda i: 0.001 * (i % 7 - 3)):
    out = []
    d = start
    for i in range(n):
        out.append((d, bank, "ALP", 1.0, 1.0, 1.0, close(i), 1000, ret(i), TS))
        d += dt.timedelta(days=1)
    return out


def test_indicator_warm_up_and_exact_averages(spark):
    rows = price_rows(205, close=lambda i: round(10 + (i * 37 % 101) / 100, 2))
    df = mk.price_indicators(spark.createDataFrame(rows, SHARE_PRICES)).orderBy("Date").collect()
    closes = [r[6] for r in rows]
    rets = [r[8] for r in rows]
    for i, r in enumerate(df):
        assert (r.Volatility_30d is None) == (i < 29)
        assert (r.MA_50 is None) == (i < 49)
        assert (r.MA_200 is None) == (i < 199)
        if i >= 29:
            expect = float(np.std(rets[i - 29 : i + 1], ddof=1) * math.sqrt(252))
            assert math.isclose(r.Volatility_30d, expect, rel_tol=1e-9)
        if i >= 49:
            cents = sum(round(c * 100) for c in closes[i - 49 : i + 1])
            assert r.MA_50 == round(cents / 50) / 100


def test_indicators_pick_latest_record_and_read_nan_as_null(spark):
    rows = price_rows(3)
    corrected = list(rows[1])
    corrected[6] = 555.0
    corrected[9] = TS + dt.timedelta(days=2)
    nan_row = list(rows[2])
    nan_row[6] = float("nan")
    feed = [rows[0], rows[0], rows[1], tuple(corrected), tuple(nan_row)]
    out = mk.price_indicators(spark.createDataFrame(feed, SHARE_PRICES)).orderBy("Date").collect()
    assert [r.Close for r in out] == [100.0, 555.0, None]


def test_clean_prices_drops_invalid_and_fills(spark):
    rows = price_rows(4, close=lambda i: [10.0, 0.0, -1.0, None][i])
    ind = mk.price_indicators(spark.createDataFrame(rows, SHARE_PRICES))
    out = mk.clean_prices(ind).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.Volatility_30d, r.MA_50, r.MA_200, r.YearQ, r.Month) == (0.0, 10.0, 10.0, "2020Q1", 1)


def test_yearly_kpis_edge_cases(spark):
    rows = [
        (dt.date(2020, 12, 30), "A", 100.0, 0.0, 0.0),
        (dt.date(2020, 12, 31), "A", 120.0, 0.2, 0.0),
        (dt.date(2021, 1, 4), "A", 90.0, -1.0, 0.0),
        (dt.date(2021, 1, 5), "A", 90.0, 0.5, 0.0),
        (dt.date(2022, 1, 3), "A", 50.0, 0.01, 0.0),
    ]
    df = spark.createDataFrame(rows, "Date date, Bank string, Close double, Daily_Return double, Volatility_30d double")
    df = df.withColumn("Year", F.year("Date"))
    out = {r.Year: r for r in mk.yearly_market_kpis(df).collect()}
    assert out[2021].Annual_Return_Pct == -100.0
    assert out[2021].Max_Drawdown_Pct == 0.0
    assert out[2020].Max_Drawdown_Pct == 0.0
    assert out[2022].Sharpe_Ratio == 0.0
    assert out[2020].Annual_Return_Pct == 20.0


def test_compound_path(spark):
    rows = price_rows(4, close=lambda i: 50.0, ret=lambda i: [9.0, 0.1, None, -1.0][i])
    out = mk.compound_price_path(mk.latest_prices(spark.createDataFrame(rows, SHARE_PRICES)))
    got = [r.Path_Close for r in out.orderBy("Date").collect()]
    assert got[0] == 50.0 and math.isclose(got[1], 55.0) and math.isclose(got[2], 55.0) and got[3] == 0.0


def loan(i, bank="Alpha", amount=20_000.0, rate=5.0, status="Current", npa=0, ts=TS):
    return (i, bank, "Mortgage", amount, rate, dt.date(2021, 5, 1), 10, status, npa, "UK", ts)


def test_clean_loans_filters_and_keeps_repeats(spark):
    rows = [loan(1, rate=0.99), loan(2, rate=1.0), loan(3, rate=25.0), loan(4, rate=25.01),
            loan(5, amount=0.0), loan(6, amount=float("nan")), loan(7, rate=None), loan(2, rate=1.0)]
    out = ln.clean_loans(spark.createDataFrame(rows, LOAN_BOOK)).collect()
    assert sorted(r.Loan_Id for r in out) == [2, 2, 3]
    assert {r.Issue_Year for r in out} == {2021}


def test_loan_rate_ties_round_half_even(spark):
    rows = [loan(i, status="90+ DPD" if i < 21 else "Current", npa=1 if i < 21 else 0) for i in range(800)]
    out = ln.kpi_loan_summary(spark.createDataFrame(rows, LOAN_BOOK)).first()
    assert out.NPA_Rate_Pct == 2.62 and out.NPA_Count == 21 and out.Portfolio_Health == "Watch"
    assert out.Total_Exposure_Mn == 16.0 and out.Avg_Loan_Size == 20000.0


def test_current_loans_latest_version(spark):
    rows = [loan(1, status="Current"), loan(1, status="90+ DPD", npa=1, ts=TS + dt.timedelta(days=3)), loan(1, status="Current")]
    out = ln.current_loans(spark.createDataFrame(rows, LOAN_BOOK)).collect()
    assert [(r.Loan_Id, r.Status) for r in out] == [(1, "90+ DPD")]


def test_percentiles_are_group_values_within_rank_error(spark):
    rows = [loan(i, amount=float(1000 + (i * 7919) % 5000)) for i in range(3000)]
    out = ln.loan_size_percentiles(spark.createDataFrame(rows, LOAN_BOOK)).first()
    amounts = sorted(r[3] for r in rows)
    n = len(amounts)
    for p, v in ((0.5, out.P50), (0.9, out.P90), (0.99, out.P99)):
        assert v in amounts
        exact = math.ceil(p * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n
    assert out.P50 <= out.P90 <= out.P99


def test_snapshot_takes_last_non_null_per_column(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2020, 3, 31), 1.0, 5.0), ("A", dt.date(2020, 6, 30), None, 6.0)],
        "Bank string, Date date, ROE_Pct double, Revenue_Bn double",
    )
    r = sc.latest_snapshot(df, columns=["ROE_Pct", "Revenue_Bn"]).first()
    assert (r.ROE_Pct, r.Revenue_Bn) == (1.0, 6.0)


def test_scorecard_drops_bank_without_loans(spark):
    stmts = [statement("2020-Q1", bank="A", ni=1.5, npa=1.51, cap=15.7, roe=10.27), statement("2020-Q1", bank="B")]
    kpis = fin.kpi_financials(fin.clean_financials(spark.createDataFrame(stmts, QUARTERLY_STATEMENTS)))
    loans = ln.kpi_loan_summary(spark.createDataFrame([loan(1, bank="A")], LOAN_BOOK))
    out = sc.bank_scorecard(kpis, loans).collect()
    assert [(r.Bank, r.Overall_Health_Score, r.Overall_Rating) for r in out] == [("A", 93, "Strong")]


def series_df(spark, ys, bank="A"):
    rows = [(bank, 2019 + i // 4, i % 4 + 1, float(y), 1.0) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "Bank string, Year int, Quarter int, Revenue_Bn double, NPA_Ratio_Pct double")


def test_forecast_exact_quadratic_and_gap(spark):
    kpis = series_df(spark, [t * t for t in range(24)])
    rev = fc.forecasts(kpis).where("Metric = 'Revenue_Bn'").orderBy("Forecast_Year", "Forecast_Quarter").collect()
    assert rev[0].Forecast_Value == 625.0 and rev[0].Period == "2025-Q1"
    assert [r.Period for r in rev] == ["2025-Q1", "2025-Q2", "2025-Q3", "2025-Q4"]
    no_gap = fc.forecasts(kpis, gap=0).where("Metric = 'Revenue_Bn'").orderBy("Forecast_Quarter").first()
    assert no_gap.Forecast_Value == 576.0


def test_fit_matches_numpy_polyfit(spark):
    rng = np.random.default_rng(3)
    ys = list(np.round(5 + 0.1 * np.arange(17) + rng.normal(0, 0.3, 17), 3))
    m = fc.fit_quadratic_trend(fc.metric_series(series_df(spark, ys))).where("Metric = 'Revenue_Bn'").first()
    c, b, a = np.polyfit(np.arange(17), ys, 2)
    assert math.isclose(m.Intercept, a, rel_tol=1e-9) and math.isclose(m.Linear, b, rel_tol=1e-7)
    assert math.isclose(m.Quadratic, c, rel_tol=1e-7)
    fit = a + b * np.arange(17) + c * np.arange(17) ** 2
    assert math.isclose(m.MAPE_Pct, float(np.mean(np.abs(ys - fit) / np.abs(ys)) * 100), rel_tol=1e-9)


def test_short_series_fit_line_and_constant(spark):
    two = fc.fit_quadratic_trend(fc.metric_series(series_df(spark, [2.0, 4.0]))).where("Metric = 'Revenue_Bn'").first()
    assert (two.n, two.Intercept, two.Linear, two.Quadratic, two.MAPE_Pct) == (2, 2.0, 2.0, 0.0, 0.0)
    one = fc.fit_quadratic_trend(fc.metric_series(series_df(spark, [3.0]))).where("Metric = 'Revenue_Bn'").first()
    assert (one.n, one.Intercept, one.Linear, one.Quadratic) == (1, 3.0, 0.0, 0.0)


def test_falling_trend_floors_value_and_lower_bound(spark):
    kpis = series_df(spark, [10 - t * t * 0.1 for t in range(12)])
    rows = fc.forecasts(kpis).where("Metric = 'Revenue_Bn'").collect()
    assert all(r.Forecast_Value == 0.0 and r.Lower_Bound == 0.0 and r.Upper_Bound < 0 for r in rows)


def test_statement_consistency_flags_only_checkable_disagreements(spark):
    from bankwatch.operators import quality

    later = TS + dt.timedelta(days=30)
    rows = [
        statement("2020-Q1", rev=5.0, cost=3.0, cti=60.0),
        statement("2020-Q2", rev=5.0, cost=3.0, cti=70.0),
        statement("2020-Q3", rev=5.0, cost=3.0, cti=70.0),
        statement("2020-Q3", rev=5.0, cost=3.5, cti=70.0, filed=later),
        statement("2020-Q4", rev=0.0, cost=3.0, cti=60.0),
        statement("2021-Q1", rev=float("nan"), cost=3.0, cti=10.0),
        statement("2021-Q2", rev=5.0, cost=None, cti=10.0),
        statement("2021-Q3", rev=4.0, cost=2.0, cti=50.5),
        statement("2021-Q4", rev=4.0, cost=2.0, cti=49.25),
    ]
    out = quality.statement_consistency(spark.createDataFrame(rows, QUARTERLY_STATEMENTS)).collect()
    got = {r.Quarter: (r.Implied_Cost_to_Income, r.Gap_Pct_Points) for r in out}
    assert got == {"2020-Q2": (60.0, 10.0), "2021-Q4": (50.0, -0.75)}


def test_quarter_stress_span_from_raw_dates_gives_same_rows(spark, data_root):
    import os

    from bankwatch.operators import scenarios
    from bankwatch.plans import financial_jobs
    from bankwatch.sources import raw
    from bankwatch.testing import assert_same_rows, spark_rows

    odd = os.path.join(data_root, "odd")
    clean = financial_jobs.clean_financials_frame(spark, odd)
    stress = raw.quarter_stress(spark, odd)
    wide = raw.quarterly_statements(spark, odd).select("Date")
    assert_same_rows(
        spark_rows(scenarios.apply_quarter_stress(clean, stress, span=wide)),
        spark_rows(scenarios.apply_quarter_stress(clean, stress)),
    )


def test_late_price_records_do_not_depend_on_the_session_time_zone(spark):
    from bankwatch.operators import quality

    day = dt.date(2021, 3, 1)
    rows = [
        # Received 23:30 UTC on the next day: on time in UTC, "late" in UTC+1.
        (day, "B", "T", 1.0, 1.0, 1.0, 1.0, 10, 0.0, dt.datetime(2021, 3, 2, 23, 30)),
        # Received 00:30 UTC two days later: late in UTC, on time in UTC-8.
        (day + dt.timedelta(days=1), "B", "T", 1.0, 1.0, 1.0, 1.0, 10, 0.0, dt.datetime(2021, 3, 4, 0, 30)),
    ]
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        feed = spark.createDataFrame(rows, SHARE_PRICES)
        expected = [tuple(r) for r in quality.price_feed_quality(feed).collect()]
        for zone in ["America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in quality.price_feed_quality(feed).collect()]
            assert got == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
    assert expected[0][-1] == 1
