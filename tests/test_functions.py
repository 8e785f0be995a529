import math

import pytest
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.formatting import fixed, grouped
from bankwatch.functions.rounding import round_even, round_half_up


def one(spark, expr, value, typ="double"):
    df = spark.createDataFrame([(value,)], f"x {typ}")
    return df.select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "x, places, expected",
    [(2.625, 2, 2.62), (2.635, 2, 2.64), (0.0125, 3, 0.012), (-0.001, 2, 0.0), (None, 2, None), (1.5, 0, 2.0), (2.5, 0, 2.0)],
)
def test_round_even(spark, x, places, expected):
    got = one(spark, lambda c: round_even(c, places), x)
    assert got == expected
    if got == 0.0:
        assert math.copysign(1.0, got) == 1.0


@pytest.mark.parametrize("x, expected", [(2.625, 2.63), (-2.625, -2.63), (0.285, 0.28)])
def test_round_half_up(spark, x, expected):
    assert one(spark, lambda c: round_half_up(c, 2), x) == expected


@pytest.mark.parametrize(
    "x, places, kw, expected",
    [
        (0.125, 2, {}, "0.12"),
        (0.375, 2, {}, "0.38"),
        (2.675, 2, {}, "2.67"),
        (1.005, 2, {}, "1.00"),
        (13.26, 1, {"suffix": "%"}, "13.3%"),
        (3.2, 1, {"suffix": "%", "sign": True}, "+3.2%"),
        (-0.44, 1, {"suffix": "%", "sign": True}, "-0.4%"),
        (-12.345678, 3, {}, "-12.346"),
        (None, 2, {}, None),
    ],
)
def test_fixed_matches_python_formatting(spark, x, places, kw, expected):
    assert one(spark, lambda c: fixed(c, places, **kw), x) == expected
    if x is not None:
        spec = f"{'+' if kw.get('sign') else ''}.{places}f"
        assert expected == format(x, spec) + kw.get("suffix", "")


def test_grouped_thousands(spark):
    assert one(spark, lambda c: grouped(c, 0), 1234567.5) == "1,234,568"
    assert one(spark, lambda c: grouped(c, 0), 999.0) == "999"


def test_fixed_random_values_match_python(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.uniform(-1000, 1000), rnd.choice([1, 2, 3, 4])) for _ in range(400)]
    vals += [k / 8 for k in range(-40, 40)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", fixed(F.col("x"), 2).alias("f2"), fixed(F.col("x"), 1).alias("f1")).collect()
    for r in rows:
        assert r.f2 == format(r.x, ".2f") or (r.x < 0 and r.f2 == format(r.x, ".2f").lstrip("-")), r
        assert r.f1 == format(r.x, ".1f") or (r.x < 0 and r.f1 == format(r.x, ".1f").lstrip("-")), r


LABEL_CASES = [
    (rules.npa_health, [(2.49, "Healthy"), (2.5, "Watch"), (3.99, "Watch"), (4.0, "Stressed"), (None, "Stressed")]),
    (rules.profitability_rating, [(25.01, "Excellent"), (25.0, "Good"), (15.0, "Fair"), (8.0, "Poor"), (None, "Poor")]),
    (rules.npa_trend, [(-0.051, "Improving"), (-0.05, "Stable"), (0.05, "Stable"), (0.051, "Worsening"), (None, "Stable")]),
    (rules.basel_status, [(15.0, "Well Capitalised"), (14.99, "Adequately Capitalised"), (10.0, "Adequately Capitalised"), (9.99, "Under Pressure")]),
    (rules.portfolio_health, [(1.49, "Healthy"), (1.5, "Watch"), (3.0, "Stressed"), (None, "Stressed")]),
    (rules.risk_flag, [(0.31, "High"), (0.3, "Medium"), (0.15, "Low"), (None, "Low")]),
    (rules.forecast_confidence, [(4.99, "High"), (5.0, "Medium"), (10.0, "Low")]),
]


@pytest.mark.parametrize("rule, cases", LABEL_CASES)
def test_label_thresholds(spark, rule, cases):
    for value, expected in cases:
        assert one(spark, rule, value) == expected, (rule.__name__, value)


def test_amount_band_is_right_closed(spark):
    got = [one(spark, rules.amount_band, v) for v in (10_000.0, 10_000.01, 50_000.0, 500_000.0, 500_000.01, 0.0, None)]
    assert got == ["<10K", "10-50K", "10-50K", "200-500K", "500K+", None, None]


def test_health_score_bounds(spark):
    df = spark.createDataFrame(
        [("Poor", "Stressed", "Under Pressure", 1.0), ("Excellent", "Healthy", "Well Capitalised", 12.5),
         ("Good", "Watch", "Well Capitalised", 12.0)],
        "p string, n string, b string, r double",
    )
    rows = df.select(
        rules.health_score(F.col("p"), F.col("n"), F.col("b"), F.col("r")).alias("s")
    ).withColumn("rating", rules.overall_rating(F.col("s"))).collect()
    assert [(r.s, r.rating) for r in rows] == [(16, "Critical"), (100, "Strong"), (76, "Stable")]


def test_npa_flag_exact_text(spark):
    got = [one(spark, rules.npa_flag, s, "string") for s in ("90+ DPD", "Written Off", "written off", "90+ DPD ", None, "Current")]
    assert got == [1, 1, 0, 0, 0, 0]
