"""Grouped quadratic trend forecasts: every (Bank, Metric) series in one job.

The series index is always t = 0..n-1, so the least-squares quadratic has a
closed form in orthogonal polynomials of t:

    u = t - (n - 1) / 2,   p = u^2 - (n^2 - 1) / 12
    fit(t) = mean(y) + u * S(u y) / S(u^2) + p * S(p y) / S(p^2)

with S(u^2) = n (n^2 - 1) / 12 and S(p^2) = n (n^2 - 1) (n^2 - 4) / 180. Only
plain sums of y, t*y and t^2*y are needed, so each series is an aggregate; a
zero denominator (n < 3) drops that term, giving a line or a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import rules
from bankwatch.functions.calendar import add_quarters, period_label, quarter_index
from bankwatch.functions.rounding import round_even

# Float64 machine epsilon, the floor of |y| in the percentage error.
EPSILON = 2.220446049250313e-16

# Forecast metrics and their display labels.
METRICS = {"Revenue_Bn": "Revenue", "NPA_Ratio_Pct": "NPA Ratio"}


def metric_series(kpis: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """Long series (Bank, Metric, Year, Quarter, t, y), t numbering each series from 0."""
    long = kpis.select("Bank", "Year", "Quarter", *metrics).unpivot(
        ["Bank", "Year", "Quarter"], list(metrics), "Metric", "y"
    )
    long = long.where(F.col("y").isNotNull())
    w = Window.partitionBy("Bank", "Metric").orderBy("Year", "Quarter")
    return long.withColumn("t", (F.row_number().over(w) - 1).cast("double"))


def _terms(n: Column, s0: Column, s1: Column, s2: Column):
    m = (n - 1) / 2
    k = (n * n - 1) / 12
    su2 = n * (n * n - 1) / 12
    sp2 = n * (n * n - 1) * (n * n - 4) / 180
    mean = s0 / n
    beta_u = F.when(su2 > 0, (s1 - m * s0) / su2).otherwise(F.lit(0.0))
    su2y = s2 - 2 * m * s1 + m * m * s0
    beta_p = F.when(sp2 > 0, (su2y - k * s0) / sp2).otherwise(F.lit(0.0))
    return mean, beta_u, beta_p, m, k


def fit_quadratic_trend(series: DataFrame) -> DataFrame:
    """Per (Bank, Metric): n, the coefficients of y = a + b t + c t^2 and the in-sample MAPE."""
    w = Window.partitionBy("Bank", "Metric")
    n = F.count(F.lit(1)).over(w).cast("double")
    s0 = F.sum("y").over(w)
    s1 = F.sum(F.col("t") * F.col("y")).over(w)
    s2 = F.sum(F.col("t") * F.col("t") * F.col("y")).over(w)
    staged = series.withColumns({"_n": n, "_s0": s0, "_s1": s1, "_s2": s2})
    mean, bu, bp, m, k = _terms(F.col("_n"), F.col("_s0"), F.col("_s1"), F.col("_s2"))
    staged = staged.withColumns({"_mean": mean, "_bu": bu, "_bp": bp, "_m": m, "_k": k})
    u = F.col("t") - F.col("_m")
    fit = F.col("_mean") + F.col("_bu") * u + F.col("_bp") * (u * u - F.col("_k"))
    err = F.abs(F.col("y") - fit) / F.greatest(F.abs(F.col("y")), F.lit(EPSILON))
    staged = staged.withColumn("_ape", err)
    agg = staged.groupBy("Bank", "Metric").agg(
        F.first("_n").alias("_n"),
        F.first("_mean").alias("_mean"),
        F.first("_bu").alias("_bu"),
        F.first("_bp").alias("_bp"),
        F.first("_m").alias("_m"),
        F.first("_k").alias("_k"),
        F.avg("_ape").alias("_mape"),
        F.max_by(F.struct("Year", "Quarter"), "t").alias("_last"),
    )
    mu, bu_, bp_, m_, k_ = (F.col(c) for c in ("_mean", "_bu", "_bp", "_m", "_k"))
    return agg.select(
        "Bank",
        "Metric",
        F.col("_n").cast("long").alias("n"),
        (mu - bu_ * m_ + bp_ * (m_ * m_ - k_)).alias("Intercept"),
        (bu_ - 2 * m_ * bp_).alias("Linear"),
        bp_.alias("Quadratic"),
        (F.col("_mape") * F.lit(100.0)).alias("MAPE_Pct"),
        F.col("_last.Year").alias("Last_Year"),
        F.col("_last.Quarter").alias("Last_Quarter"),
        mu.alias("_mean"),
        bu_.alias("_bu"),
        bp_.alias("_bp"),
        m_.alias("_m"),
        k_.alias("_k"),
    )


MODEL_COLUMNS = ["Bank", "Metric", "n", "Intercept", "Linear", "Quadratic", "MAPE_Pct"]


def forecast_horizon(
    models: DataFrame, horizon: int = 4, gap: int = 1, band_rate: float = 0.03
) -> DataFrame:
    """``horizon`` quarters per series, with 3%-per-step bands and a confidence label.

    Step i is evaluated at t = n - 1 + gap + i and labelled i quarters after the
    series' last quarter (``gap=1`` skips t = n, as the published forecasts do).
    """
    steps = models.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = F.col("n").cast("double") - 1 + gap + F.col("i")
    u = t - F.col("_m")
    f = F.col("_mean") + F.col("_bu") * u + F.col("_bp") * (u * u - F.col("_k"))
    staged = steps.withColumn("_f", f)
    year, quarter = add_quarters(F.col("Last_Year"), F.col("Last_Quarter"), F.col("i"))
    band = F.abs(F.col("_f")) * F.lit(band_rate) * F.col("i")
    labels = F.create_map(*[F.lit(x) for kv in METRICS.items() for x in kv])
    return staged.select(
        "Bank",
        "Metric",
        F.coalesce(labels[F.col("Metric")], F.col("Metric")).alias("Metric_Label"),
        year.alias("Forecast_Year"),
        quarter.alias("Forecast_Quarter"),
        period_label(year, quarter).alias("Period"),
        round_even(F.greatest(F.col("_f"), F.lit(0.0)), 3).alias("Forecast_Value"),
        round_even(F.greatest(F.col("_f") - band, F.lit(0.0)), 3).alias("Lower_Bound"),
        round_even(F.col("_f") + band, 3).alias("Upper_Bound"),
        round_even(F.col("MAPE_Pct"), 2).alias("Model_MAPE_Pct"),
        rules.forecast_confidence(F.col("MAPE_Pct")).alias("Confidence"),
    )


def backtest(kpis: DataFrame, min_quarters: int = 12, horizon: int = 4, gap: int = 1, band_rate: float = 0.03) -> DataFrame:
    """Out-of-sample error of the forecasts: each is made from the quarters up to its origin alone.

    Running sums give the fit at every quarter of a series in one pass. Each
    quarter then meets the fits of the ``horizon`` quarters before it, found by a
    range frame over the same sorted series.
    """
    series = Window.partitionBy("Bank", "Metric").orderBy("_q")
    known = metric_series(kpis).withColumn("_q", quarter_index(F.col("Year"), F.col("Quarter")))
    sums = {f"_s{i}": F.sum(F.pow("t", F.lit(i)) * F.col("y")).over(series) for i in range(3)}
    n = F.col("t") + 1
    mean, bu, bp, m, k = _terms(n, F.col("_s0"), F.col("_s1"), F.col("_s2"))
    fit = F.struct(
        F.col("_q").alias("q"), n.alias("n"), mean.alias("mean"), bu.alias("bu"), bp.alias("bp"), m.alias("m"), k.alias("k")
    )
    before = F.collect_list(F.when(n >= min_quarters, F.col("_fit"))).over(series.rangeBetween(-horizon, -1))
    tested = known.withColumns(sums).withColumn("_fit", fit).withColumn("_fits", before)
    origins = tested.select("Bank", "Metric", "y", "_q", F.inline("_fits"))
    ahead = F.col("_q") - F.col("q")
    u = F.col("n") - 1 + gap + ahead - F.col("m")
    f = F.col("mean") + F.col("bu") * u + F.col("bp") * (u * u - F.col("k"))
    made = origins.select("Bank", "Metric", "y", ahead.cast("int").alias("Horizon"), f.alias("_f"))
    actual, band = F.col("y"), F.abs("_f") * F.lit(band_rate) * F.col("Horizon")
    error = F.abs(actual - F.greatest("_f", F.lit(0.0))) / F.greatest(F.abs(actual), F.lit(EPSILON))
    held = actual.between(F.greatest(F.col("_f") - band, F.lit(0.0)), F.col("_f") + band)
    return made.groupBy("Bank", "Metric", "Horizon").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(error) * F.lit(100.0)).alias("MAPE_Pct"),
        (F.avg(held.cast("double")) * F.lit(100.0)).alias("In_Band_Pct"),
    )


def forecasts(kpis: DataFrame, horizon: int = 4, gap: int = 1) -> DataFrame:
    """Trend forecasts of revenue and NPA ratio per bank from kpi_financials."""
    return forecast_horizon(fit_quadratic_trend(metric_series(kpis)), horizon, gap)


def select_metric(fc: DataFrame, metric: str = "Revenue_Bn") -> DataFrame:
    """One metric's Bank, Period, Forecast_Value and Confidence, in period order."""
    return (
        fc.where(F.col("Metric") == metric)
        .orderBy("Bank", "Forecast_Year", "Forecast_Quarter")
        .select("Bank", "Period", "Forecast_Value", "Confidence")
    )


def earliest_confidence(fc: DataFrame, metric: str = "Revenue_Bn") -> DataFrame:
    """Per bank, the confidence and period of its earliest forecast row."""
    first = fc.where(F.col("Metric") == metric).groupBy("Bank").agg(
        F.min_by(F.struct("Period", "Confidence"), F.struct("Forecast_Year", "Forecast_Quarter")).alias(
            "_r"
        )
    )
    return first.select("Bank", F.col("_r.Period").alias("Period"), F.col("_r.Confidence").alias("Confidence"))


def forecast_pivot(fc: DataFrame) -> DataFrame:
    """Forecast values side by side: a row per metric and bank, a column per period.

    The number of columns follows the calendar, not the number of banks.
    """
    return fc.groupBy("Metric", "Bank").pivot("Period").agg(F.first("Forecast_Value")).orderBy("Metric", "Bank")
