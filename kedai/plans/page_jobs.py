"""Jobs over saved portal API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kedai.catalog import Tables
from kedai.sources import api_pages


def flatten_grab_json(spark: SparkSession, root: str) -> DataFrame:
    """Ledger-shaped rows from saved Grab transaction pages."""
    return api_pages.flatten_grab_json(Tables(spark, root).api_pages)


def flatten_merchant_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listed merchants of successful Shopee merchant-list pages."""
    return api_pages.flatten_merchant_listings(Tables(spark, root).api_pages)


def flatten_report_listings(spark: SparkSession, root: str) -> DataFrame:
    """Generated reports of successful Shopee report-list pages."""
    return api_pages.flatten_report_listings(Tables(spark, root).api_pages)
