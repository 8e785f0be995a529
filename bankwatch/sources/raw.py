"""Readers of the raw input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankwatch.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def share_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "share_prices")


def quarterly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quarterly_statements")


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "loan_book")


def banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "banks")


def revenue_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "revenue_plans")


def return_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "return_shocks")


def quarter_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quarter_stress")


def loan_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "loan_stress")


def loan_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "loan_assessments")
