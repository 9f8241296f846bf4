"""Data quality audits for the staging tables and the star schema built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import from_epoch_millis
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.relational import create_summary_df, union_all
from starflow.plans.star import (
    PLAY_COLUMNS,
    PLAY_PAGE,
    SONG_JOIN_KEYS,
    select_catalog_columns,
    filter_plays,
)
from starflow.tables import Table


def profile_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Compute null counts, exact distinct counts, ranges and string sizes for every column in a single scan."""
    is_text = {name: data_type == "string" for name, data_type in table.columns.items()}
    text_template = "`{}`, bigint(NULL)"
    number_template = "string(NULL), bigint(`{}`)"
    stack_args = ", ".join(
        f"{index}, {(text_template if is_text_column else number_template).format(name)}"
        for index, (name, is_text_column) in enumerate(is_text.items())
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(is_text)}, {stack_args}) AS (column_no, text, number)"
    )
    profiles = (
        unpivoted_df.groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(
                "sum(count) FILTER (WHERE text IS NULL AND number IS NULL) AS nulls"
            ),
            F.expr("count(text) + count(number) AS distinct_values"),
            F.expr("sum(count) FILTER (WHERE text = '') AS empty_strings"),
            F.expr("max(octet_length(text)) AS max_bytes"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )
    column_metadata = [
        (index, name, is_text_column)
        for index, (name, is_text_column) in enumerate(is_text.items())
    ]
    metadata_df = create_summary_df(
        rows.sparkSession,
        column_metadata,
        "column_no int, column_name string, is_text boolean",
    )
    return metadata_df.join(profiles, "column_no", "left").selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("row_count", "nulls", "distinct_values")
        ),
        "IF(is_text, zeroifnull(empty_strings), NULL) AS empty_strings",
        "max_bytes",
        "min_value",
        "max_value",
    )


def audit_session_items(events: DataFrame) -> DataFrame:
    """Return the sessions whose item numbers are not consecutive from 0, or that have multiple users."""
    items = events.selectExpr(
        "sessionid",
        "userid",
        "IF(iteminsession >= 0, bigint(iteminsession), NULL) AS item",
    )
    sessions = items.groupBy(F.col("sessionid").alias("session_id")).agg(
        F.expr("count(*) AS events"),
        F.expr("count(*) - count(item) AS unnumbered"),
        F.expr("zeroifnull(max(item) + 1) - count(DISTINCT item) AS missing_items"),
        F.expr("count(item) - count(DISTINCT item) AS repeated_items"),
        F.expr("count(DISTINCT userid) AS users"),
    )
    return sessions.filter(
        "unnumbered > 0 OR missing_items > 0 OR repeated_items > 0 OR users > 1"
    )


def reconcile_plays_to_facts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile daily event and fact counts across filtering, unmatched plays, fan-out, deduplication and quarantine.

    Duplicate catalog rows are pre-aggregated to a count, so their fan-out is measured without materializing it.
    """
    start_time = from_epoch_millis("ts")
    day = start_time.cast("date").alias("day")
    daily_event_counts = events.groupBy(day).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    )

    catalog_counts = (
        select_catalog_columns(songs, "song_id", "artist_id")
        .groupBy(*SONG_JOIN_KEYS, "song_id", "artist_id")
        .count()
    )
    joined_plays = join_broadcast_or_salted(
        filter_plays(events).select(*PLAY_COLUMNS),
        catalog_counts,
        SONG_JOIN_KEYS,
        "left",
    )
    candidate_facts = joined_plays.groupBy(
        day,
        start_time,
        "userid",
        "level",
        "song_id",
        "artist_id",
        "sessionid",
        "location",
        "useragent",
    ).agg(
        F.count_if(F.isnull("song_id")).alias("unmatched"),
        F.sum("count").alias("joined"),
    )
    daily_fact_counts = candidate_facts.groupBy("day").agg(
        F.expr("sum(unmatched) AS unmatched_plays"),
        F.expr("sum(joined) AS joined_rows"),
        F.expr("sum(joined - 1) AS collapsed_rows"),
        F.expr(
            "count(song_id) - count(song_id, userid, level, artist_id) AS quarantined_rows"
        ),
        F.expr("count(song_id, userid, level, artist_id) AS facts"),
    )
    return daily_event_counts.join(daily_fact_counts, "day", "left").fillna(0)


def audit_star_references(
    facts: DataFrame, dimensions: Sequence[tuple[Table, DataFrame]]
) -> DataFrame:
    """Audit referential integrity per dimension, reporting orphan facts, unused keys and join fan-out.

    The metrics are derived from per-key counts on both sides, so the join itself is never run.
    """
    keys = [table.key for table, _ in dimensions]

    def build_key_exprs(table: Table) -> list[str]:
        return [
            f"'{table.name}' AS dimension",
            *(key if key == table.key else f"NULL AS {key}" for key in keys),
        ]

    foreign_key_structs = ", ".join(
        f"struct({', '.join(build_key_exprs(table))})" for table, _ in dimensions
    )
    key_dfs = [
        facts.selectExpr(
            f"inline(array({foreign_key_structs}))", "1 AS uses", "0 AS listings"
        )
    ]
    for table, rows in dimensions:
        key_dfs.append(
            rows.selectExpr(*build_key_exprs(table), "0 AS uses", "1 AS listings")
        )
    # Zero-count placeholders ensure that empty dimensions still appear in the report.
    placeholder_rows = [(table.name, 0, 0) for table, _ in dimensions]
    key_counts = (
        union_all(key_dfs)
        .groupBy("dimension", *keys)
        .agg(F.sum("uses").alias("uses"), F.sum("listings").alias("listings"))
        .drop(*keys)
        .union(
            create_summary_df(
                facts.sparkSession,
                placeholder_rows,
                "dimension string, uses bigint, listings bigint",
            )
        )
    )
    return key_counts.groupBy("dimension").agg(
        F.expr("sum(listings) AS dimension_rows"),
        F.expr("count_if(listings > 0) AS distinct_keys"),
        F.expr("count_if(listings > 0 AND uses = 0) AS unused_keys"),
        F.expr("sum(uses) AS facts"),
        F.expr("sum(IF(listings = 0, uses, 0)) AS orphan_facts"),
        F.expr("sum(IF(listings > 1, uses, 0)) AS multiplied_facts"),
        F.expr("sum(uses * listings) AS joined_rows"),
    )
