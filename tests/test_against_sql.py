"""Each job compared with its plain-SQL statement, run in DuckDB over the same tables."""

import os

import pytest

from bankwatch.plans import (
    financial_jobs as fj,
    forecast_jobs as fcj,
    loan_jobs as lj,
    market_jobs as mj,
    quality_jobs as qj,
    refresh_jobs as rj,
    risk_jobs as kj,
    scenario_jobs as sj,
    scorecard_jobs as scj,
)
from bankwatch.testing import assert_same_rows, spark_rows, sql_frame

CASES = [
    (kj.allowance_movement, kj.ALLOWANCE_MOVEMENT_SQL),
    (kj.maturity_ladder, kj.MATURITY_LADDER_SQL),
    (kj.var_backtest, kj.VAR_BACKTEST_SQL),
    (sj.plan_variance, sj.PLAN_VARIANCE_SQL),
    (fj.clean_financials, fj.CLEAN_FINANCIALS_SQL),
    (fj.kpi_financials, fj.KPI_FINANCIALS_SQL),
    (fj.latest_quarter, fj.LATEST_QUARTER_SQL),
    (fj.latest_year, fj.LATEST_YEAR_SQL),
    (fj.bank_summary_view, fj.BANK_SUMMARY_SQL),
    (lj.clean_loans, lj.CLEAN_LOANS_SQL),
    (lj.kpi_loan_summary, lj.KPI_LOAN_SUMMARY_SQL),
    (lj.kpi_loan_by_type, lj.KPI_LOAN_BY_TYPE_SQL),
    (lj.loan_summary, lj.LOAN_SUMMARY_SQL),
    (lj.loan_type_breakdown, lj.LOAN_TYPE_BREAKDOWN_SQL),
    (lj.npa_flag, lj.NPA_FLAG_SQL),
    (scj.bank_scorecard, scj.BANK_SCORECARD_SQL),
    (scj.scorecard_brief, scj.SCORECARD_BRIEF_SQL),
    (scj.portfolio_kpis, scj.PORTFOLIO_KPIS_SQL),
    (scj.rating_distribution, scj.RATING_DISTRIBUTION_SQL),
    (scj.report_scorecard, scj.REPORT_SCORECARD_SQL),
    (scj.report_capital_adequacy, scj.REPORT_CAPITAL_ADEQUACY_SQL),
    (scj.report_asset_quality, scj.REPORT_ASSET_QUALITY_SQL),
    (scj.report_loan_portfolio, scj.REPORT_LOAN_PORTFOLIO_SQL),
    (scj.report_executive_summary, scj.REPORT_EXECUTIVE_SUMMARY_SQL),
    (mj.price_indicators, mj.PRICE_INDICATORS_SQL),
    (mj.clean_prices, mj.CLEAN_PRICES_SQL),
    (mj.kpi_stock_performance, mj.KPI_STOCK_PERFORMANCE_SQL),
    (mj.stock_summary, mj.STOCK_SUMMARY_SQL),
    (mj.distinct_banks, mj.DISTINCT_BANKS_SQL),
    (mj.ticker_extracts, mj.TICKER_EXTRACTS_SQL),
    (fcj.forecasts, fcj.FORECASTS_SQL),
    (fcj.fit_quadratic_trend, fcj.FIT_QUADRATIC_TREND_SQL),
    (fcj.select_metric_forecast, fcj.SELECT_METRIC_FORECAST_SQL),
    (fcj.lookup_confidence, fcj.LOOKUP_CONFIDENCE_SQL),
    (fcj.forecast_pivot, fcj.FORECAST_PIVOT_SQL),
    (fcj.report_revenue_outlook, fcj.REPORT_REVENUE_OUTLOOK_SQL),
    (fcj.performance_trend, fcj.PERFORMANCE_TREND_SQL),
    (fcj.npa_history, fcj.NPA_HISTORY_SQL),
    (fcj.npa_by_segment, fcj.NPA_BY_SEGMENT_SQL),
    (fcj.portfolio_mix, fcj.PORTFOLIO_MIX_SQL),
    (fcj.loan_drilldown, fcj.LOAN_DRILLDOWN_SQL),
    (sj.business_day_spine, sj.BUSINESS_DAY_SPINE_SQL),
    (sj.quarter_end_spine, sj.QUARTER_END_SPINE_SQL),
    (sj.growth_baseline, sj.GROWTH_BASELINE_SQL),
    (sj.derive_statement, sj.DERIVE_STATEMENT_SQL),
    (sj.apply_return_shocks, sj.APPLY_RETURN_SHOCKS_SQL),
    (sj.apply_quarter_stress, sj.APPLY_QUARTER_STRESS_SQL),
    (sj.compound_price_path, sj.COMPOUND_PRICE_PATH_SQL),
    (sj.stress_test_scorecard, sj.STRESS_TEST_SCORECARD_SQL),
    (sj.stressed_market_kpis, sj.STRESSED_MARKET_KPIS_SQL),
    (sj.missing_trading_days, sj.MISSING_TRADING_DAYS_SQL),
    (sj.missing_quarters, sj.MISSING_QUARTERS_SQL),
    (qj.price_feed_quality, qj.PRICE_FEED_QUALITY_SQL),
    (qj.capital_breaches, qj.CAPITAL_BREACHES_SQL),
    (qj.statement_consistency, qj.STATEMENT_CONSISTENCY_SQL),
    (kj.loan_status_migration, kj.LOAN_STATUS_MIGRATION_SQL),
    (kj.stressed_loan_kpis, kj.STRESSED_LOAN_KPIS_SQL),
    (kj.systemic_risk, kj.SYSTEMIC_RISK_SQL),
    (kj.rejected_records, kj.REJECTED_RECORDS_SQL),
    (rj.upsert_share_prices, rj.UPSERT_SHARE_PRICES_SQL),
    (rj.upsert_statements, rj.UPSERT_STATEMENTS_SQL),
    (rj.current_loan_book, rj.CURRENT_LOAN_BOOK_SQL),
    (rj.price_feed_stream, rj.UPSERT_SHARE_PRICES_SQL),
    (rj.loan_status_stream, rj.LOAN_STATUS_STREAM_SQL),
    (rj.incremental_kpi_refresh, fj.KPI_FINANCIALS_SQL),
    (rj.csv_round_trip, rj.CSV_ROUND_TRIP_SQL),
    (rj.load_audit, rj.LOAD_AUDIT_SQL),
    (rj.nightly_refresh, rj.NIGHTLY_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, data_dir))
    expected = sql_frame(sql, data_dir)
    assert_same_rows(actual, expected)
