"""Read staging tables stored as Parquet in a data directory, outside any warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.tables import STAGING_EVENTS, STAGING_SONGS, Table


def _read_staging_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_staging_table(spark, data_dir, STAGING_EVENTS)


def read_staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_staging_table(spark, data_dir, STAGING_SONGS)


def read_staging_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both staging tables and return them as ``(events, songs)``."""
    return read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
