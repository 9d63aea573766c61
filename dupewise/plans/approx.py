"""Cheap estimates: heavy contents, distinct contents per library, size quantiles per extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupewise.operators import approx as ap
from dupewise.sources.tables import Catalog


def approx_heavy_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents making up at least 1% of hashed files, with counts within 0.1% of all rows."""
    return ap.heavy_hashes(Catalog(spark, data_dir).entries)


def approx_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contents per library (HyperLogLog++, 1% standard error)."""
    return ap.distinct_contents_per_library(Catalog(spark, data_dir).entries)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile size per extension, rank error at most 1e-4."""
    return ap.size_quantiles(Catalog(spark, data_dir).entries)
