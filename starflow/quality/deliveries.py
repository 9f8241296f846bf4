"""Data quality checks that run on a raw delivery without staging it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.json import (
    is_well_formed,
    tagged_key,
    tagged_type,
    with_tagged_members,
)
from starflow.functions.time import utc_day
from starflow.operators.constraints import ERROR_COLUMN
from starflow.operators.joins import join_null_safe
from starflow.operators.relational import union_all
from starflow.sources.delivery import Delivery
from starflow.sources.records import mapped_keys
from starflow.storage.scratch import materialize
from starflow.tables import STAGING_EVENTS, STAGING_SONGS, Table

LOAD_ERRORS = Table(
    "load_errors",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "raw_text": "string",
    },
)


def rejected_records(delivery: Delivery) -> DataFrame:
    """Return every record that a load would reject, with its source location, reason and failing column."""
    sources = {"log": delivery.checked_events, "song": delivery.checked_songs}
    return union_all(
        validated_df.filter(F.isnotnull(ERROR_COLUMN)).selectExpr(
            f"'{source}' AS source", f"{ERROR_COLUMN}.*"
        )
        for source, validated_df in sources.items()
    )


def json_key_drift(delivery: Delivery) -> DataFrame:
    """Report the top-level keys and value types in the raw JSON, and whether each key maps to a column."""
    log_keys = mapped_keys(delivery.json_paths, STAGING_EVENTS)
    return _key_counts("log", delivery.raw_logs, log_keys).unionByName(
        _key_counts("song", delivery.raw_songs, list(STAGING_SONGS.columns))
    )


def _key_counts(source: str, raw_df: DataFrame, expected_keys: list[str]) -> DataFrame:
    members = F.col("members")
    keys = (
        with_tagged_members(raw_df, "raw_text")
        .filter(is_well_formed(members))
        .select("file_path", F.explode(members))
    )
    json_key = tagged_key(F.col("key"))
    json_type = tagged_type(F.col("value"))
    counts = (
        keys.groupBy(
            json_key.alias("json_key"), json_type.alias("json_type"), "file_path"
        )
        .count()
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
    )
    return counts.select(
        F.lit(source).alias("source"),
        "*",
        F.col("json_key").isin(expected_keys).alias("mapped"),
    )


def late_log_records(incoming_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Count incoming events by file date and arrival lag in days.

    ``incoming_events`` holds valid events with their ``file_path``. ``already_staged`` counts those
    that match a staged event on every column. Only staged events in the same time range are read.
    """
    columns = list(STAGING_EVENTS.columns)
    file_day = F.regexp_extract(
        "file_path", r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*\z", 1
    ).try_cast("date")
    event_counts = materialize(
        incoming_events.groupBy(file_day.alias("file_day"), *columns).agg(
            F.count("*").alias("copies")
        )
    )
    min_ts, max_ts = event_counts.agg(F.min("ts"), F.max("ts")).first()
    existing_events = (
        staged_events.filter(F.col("ts").between(min_ts, max_ts))
        .select(*columns)
        .distinct()
    )
    joined = join_null_safe(
        event_counts, existing_events.withColumn("known", F.lit(1)), columns, "left"
    )
    return joined.groupBy(
        "file_day", F.datediff("file_day", utc_day("ts")).alias("lag_days")
    ).agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") * F.zeroifnull("known")).alias("already_staged"),
    )
