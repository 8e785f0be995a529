"""Declared schemas of the raw input tables.

Inputs are read with these schemas rather than inferred ones, so a file with a
changed column type fails at read time instead of flowing on with a new type.
"""

from __future__ import annotations

from pyspark.sql import types as T

BANKS = T.StructType(
    [
        T.StructField("Bank_Id", T.LongType()),
        T.StructField("Bank", T.StringType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Legal_Name", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("Listed_On", T.DateType()),
        T.StructField("Delisted_On", T.DateType()),
    ]
)

SHARE_PRICES = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Bank", T.StringType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Daily_Return", T.DoubleType()),
        T.StructField("Received_At", T.TimestampType()),
    ]
)

QUARTERLY_STATEMENTS = T.StructType(
    [
        T.StructField("Quarter", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Bank", T.StringType()),
        T.StructField("Revenue_Bn", T.DoubleType()),
        T.StructField("Operating_Cost_Bn", T.DoubleType()),
        T.StructField("Net_Income_Bn", T.DoubleType()),
        T.StructField("Cost_to_Income", T.DoubleType()),
        T.StructField("NPA_Ratio_Pct", T.DoubleType()),
        T.StructField("ROE_Pct", T.DoubleType()),
        T.StructField("Capital_Ratio_Pct", T.DoubleType()),
        T.StructField("Filed_At", T.TimestampType()),
    ]
)

LOAN_BOOK = T.StructType(
    [
        T.StructField("Loan_Id", T.LongType()),
        T.StructField("Bank", T.StringType()),
        T.StructField("Loan_Type", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Interest_Rate", T.DoubleType()),
        T.StructField("Issue_Date", T.DateType()),
        T.StructField("Tenor_Years", T.IntegerType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Is_NPA", T.IntegerType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Updated_At", T.TimestampType()),
    ]
)

REVENUE_PLANS = T.StructType(
    [
        T.StructField("Bank", T.StringType()),
        T.StructField("Base_Revenue_Bn", T.DoubleType()),
        T.StructField("Growth", T.DoubleType()),
        T.StructField("Cost_Ratio", T.DoubleType()),
        T.StructField("Retention", T.DoubleType()),
        T.StructField("NPA_Base", T.DoubleType()),
    ]
)

RETURN_SHOCKS = T.StructType(
    [
        T.StructField("Scenario", T.StringType()),
        T.StructField("Shock_Id", T.LongType()),
        T.StructField("Start_Date", T.DateType()),
        T.StructField("End_Date", T.DateType()),
        T.StructField("Delta", T.DoubleType()),
    ]
)

QUARTER_STRESS = T.StructType(
    [
        T.StructField("Scenario", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Quarter", T.IntegerType()),
        T.StructField("Income_Mult", T.DoubleType()),
        T.StructField("NPA_Mult", T.DoubleType()),
    ]
)

LOAN_STRESS = T.StructType(
    [
        T.StructField("Scenario", T.StringType()),
        T.StructField("Loan_Type", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("NPA_Mult", T.DoubleType()),
    ]
)

LOAN_ASSESSMENTS = T.StructType(
    [
        T.StructField("Loan_Id", T.LongType()),
        T.StructField("Assessed_On", T.DateType()),
        T.StructField("Stage", T.IntegerType()),
        T.StructField("Exposure", T.DoubleType()),
        T.StructField("PD_12M", T.DoubleType()),
        T.StructField("PD_Lifetime", T.DoubleType()),
        T.StructField("LGD", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "banks": BANKS,
    "share_prices": SHARE_PRICES,
    "quarterly_statements": QUARTERLY_STATEMENTS,
    "loan_book": LOAN_BOOK,
    "revenue_plans": REVENUE_PLANS,
    "return_shocks": RETURN_SHOCKS,
    "quarter_stress": QUARTER_STRESS,
    "loan_stress": LOAN_STRESS,
    "loan_assessments": LOAN_ASSESSMENTS,
}

# Seven statement measures; a filing with any of them missing is incomplete.
STATEMENT_MEASURES = [
    "Revenue_Bn",
    "Operating_Cost_Bn",
    "Net_Income_Bn",
    "Cost_to_Income",
    "NPA_Ratio_Pct",
    "ROE_Pct",
    "Capital_Ratio_Pct",
]

PRICE_FEED_COLUMNS = [f.name for f in SHARE_PRICES.fields]
