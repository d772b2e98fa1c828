"""Readers for the shop's tables stored as Parquet, one dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, columns pruned by use)."""
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class ShopTables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
