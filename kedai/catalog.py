"""Access to the landed tables of a data folder.

Each landed table is a Parquet dataset named ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "grab_ledger", "grab_insights", "shopee_orders", "wallet_rows", "bookings",
    "histogram_responses", "roster", "staff_csv", "portals", "manifest", "api_pages",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes its columns to what the plan uses."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).grab_ledger`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.root, name)
