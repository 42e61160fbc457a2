"""Shared input steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqflow.sources import tables as t


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return t.read_table(spark, root, t.READINGS)


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid distinct seq."""
    return t.valid_readings(raw_readings(spark, root))


def seq_stats(spark: SparkSession, root: str) -> DataFrame:
    """The reading log's order column alone, for block bounds."""
    return raw_readings(spark, root).select("seq")


def clean_smoke(spark: SparkSession, root: str) -> DataFrame:
    return t.smoke_levels(t.read_table(spark, root, t.SMOKE))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return t.transactions(t.read_table(spark, root, t.TRANSACTIONS))


def clean_triples(spark: SparkSession, root: str) -> DataFrame:
    return t.usable_triples(t.read_table(spark, root, t.TRIPLES))
