"""Live tables maintained from a stream of staged events.

To deduplicate redelivered events however late they arrive, queries keep each event's timestamp and
fingerprint in a disk-backed state store. Late events are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.functions.text import fingerprint
from starflow.functions.time import (
    DAY_MS,
    MINUTE_MS,
    from_epoch_millis_exact,
    floor_divide,
    to_zoned_timestamp,
    to_epoch_millis,
)
from starflow.operators.joins import join_null_safe, prefilter_by_keys
from starflow.operators.ordering import top_per_group
from starflow.plans.dimensions import latest_users
from starflow.plans.star import SONG_JOIN_KEYS, filter_plays
from starflow.storage.merge import merge, apply_upserts, upsert
from starflow.storage.scratch import cached
from starflow.storage.warehouse import CommitMarker, Warehouse, get_affected_partitions
from starflow.streaming.runner import Runner
from starflow.tables import USERS, Table, weekly_partition_expr

SESSION_GAP_MS = 30 * MINUTE_MS
_LONG_SESSIONS = "long"

LIVE_USERS = Table(
    "live_users",
    {**USERS.columns, "first_ts": "bigint", "last_ts": "bigint"},
    key="user_id",
)

HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "seconds": "bigint",
    },
    partition_by=weekly_partition_expr("hour_start"),
)

TRENDING_SONGS = Table(
    "trending_songs",
    {
        "period_start": "timestamp_ntz",
        "rank": "int",
        "artist": "string",
        "song": "string",
        "listens": "bigint",
    },
    partition_by=weekly_partition_expr("period_start"),
)

LISTENING_SPELLS = Table(
    "listening_spells",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "plays": "bigint",
    },
    partition_by=f"IF(ended_at > started_at + INTERVAL 1 DAY, '{_LONG_SESSIONS}', string({weekly_partition_expr('ended_at')}))",
)
"""Sessions partitioned by end week. Rare sessions over a day get their own partition, bounding the weeks scanned per play."""


def deduplicate_events(
    events: DataFrame, dedup_keys: Sequence[str], output_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on event time and ``dedup_keys``, returning ``ts``, ``output_columns`` and ``event_time``."""
    keyed_events = _deduplicate_locally(
        events.select(
            "ts", *output_columns, fingerprint(*dedup_keys).alias("_identity")
        )
    )
    return (
        keyed_events.withColumn("event_time", to_zoned_timestamp("ts"))
        .dropDuplicates(["event_time", "_identity"])
        .drop("_identity")
    )


def _window_start(df: DataFrame, column_name: str) -> DataFrame:
    """Replace Spark's ``window`` column with its start as a timezone-naive UTC timestamp."""
    return df.withColumn(
        column_name, from_epoch_millis_exact(F.unix_millis("window.start"))
    ).drop("window")


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle. On a stream, Spark would send all duplicates of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def current_users(
    warehouse: Warehouse, events: DataFrame, runner: Runner
) -> StreamingQuery:
    """Maintain one row per user, with the attributes from their latest play."""
    warehouse.create(LIVE_USERS)
    return runner.start(
        latest_users(events),
        lambda changes, _: upsert(warehouse, LIVE_USERS, changes, ["user_id"]),
        "update",
    )


def hourly_plays(
    warehouse: Warehouse, events: DataFrame, runner: Runner
) -> StreamingQuery:
    """Maintain the play count and total song duration in seconds per UTC hour and subscription level."""
    warehouse.create(HOURLY_PLAYS)
    merge_keys = ["hour_start", "level"]
    plays = deduplicate_events(
        filter_plays(events), events.columns, ("level", "length")
    )
    windowed_totals = plays.groupBy(F.window("event_time", "1 hour"), "level").agg(
        F.count("*").alias("plays"),
        F.zeroifnull(F.sum("length")).cast("bigint").alias("seconds"),
    )
    totals = _window_start(windowed_totals, "hour_start")
    return runner.start(
        totals,
        lambda changes, _: upsert(warehouse, HOURLY_PLAYS, changes, merge_keys),
        "update",
    )


def trending_songs(
    warehouse: Warehouse, events: DataFrame, runner: Runner, size: int = 10
) -> StreamingQuery:
    """Maintain the top ``size`` songs per 24-hour window, sliding every 6 hours.

    Counts only increase, so re-ranking a window needs only its stored ranking and the top ``size`` updated counts.
    Any other updated song ranks below those with its new count, and therefore also with its stale stored count.
    """
    warehouse.create(TRENDING_SONGS)
    merge_keys = ["period_start", *SONG_JOIN_KEYS]
    listens = deduplicate_events(
        filter_plays(events, *SONG_JOIN_KEYS),
        ("sessionid", *SONG_JOIN_KEYS),
        SONG_JOIN_KEYS,
    )
    windowed_listens = listens.groupBy(
        F.window("event_time", "24 hours", "6 hours"), *SONG_JOIN_KEYS
    )
    counts = _window_start(
        windowed_listens.agg(F.count("*").alias("listens")), "period_start"
    )

    def get_top_songs(songs: DataFrame) -> DataFrame:
        return top_per_group(
            songs, ["period_start"], [F.desc("listens"), *SONG_JOIN_KEYS], size
        )

    def merge_rankings(existing: DataFrame, candidates: DataFrame) -> DataFrame:
        return get_top_songs(
            apply_upserts(existing.drop("rank"), candidates, merge_keys)
        )

    def write_batch(changes: DataFrame, _: CommitMarker) -> None:
        # count() triggers the state update first, so no task has to both aggregate and sort.
        with cached(changes):
            if changes.count():
                merge(
                    warehouse,
                    TRENDING_SONGS,
                    get_top_songs(changes).drop("rank"),
                    merge_rankings,
                )

    return runner.start(counts, write_batch, "update")


def listening_spells(
    warehouse: Warehouse, events: DataFrame, runner: Runner
) -> StreamingQuery:
    """Maintain each user's listening sessions, which end after 30 minutes without a play.

    A late play can extend a session or merge two. Each micro-batch reads only the partitions its plays
    can affect, recomputes only its own users, and rewrites only the partitions with changed sessions.
    """
    warehouse.create(LISTENING_SPELLS)
    columns = list(LISTENING_SPELLS.columns)

    def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_null_safe(existing, changes, columns, "left_anti")
        return unchanged.union(changes.filter("balance > 0").select(*columns))

    def write_batch(plays: DataFrame, mark: CommitMarker) -> None:
        with cached(plays):
            play_count = plays.count()
            if not play_count or warehouse.has_mark(LISTENING_SPELLS, mark):
                return
            end_bounds = F.array(
                *(
                    from_epoch_millis_exact(F.try_add("ts", F.lit(offset_ms)))
                    for offset_ms in (-SESSION_GAP_MS, SESSION_GAP_MS + DAY_MS)
                )
            )
            bounds_df = plays.select(
                F.explode(end_bounds).alias("ended_at")
            ).selectExpr("*", "ended_at AS started_at")
            candidate_sessions = warehouse.read(
                LISTENING_SPELLS,
                [*get_affected_partitions(LISTENING_SPELLS, bounds_df), _LONG_SESSIONS],
            )
            existing_sessions = prefilter_by_keys(
                candidate_sessions,
                plays.selectExpr("userid AS user_id"),
                ["user_id"],
                play_count,
            )
            signed_sessions = (
                merge_sessions(existing_sessions, plays)
                .selectExpr("*", "1 AS sign")
                .union(existing_sessions.selectExpr("*", "-1"))
            )
            changes = (
                signed_sessions.groupBy(*columns)
                .agg(F.sum("sign").alias("balance"))
                .filter("balance != 0")
            )
            merge(warehouse, LISTENING_SPELLS, changes, apply_changes, mark)

    return runner.start(
        deduplicate_events(filter_plays(events, "userid"), ["userid"], ["userid"]),
        write_batch,
    )


def merge_sessions(sessions: DataFrame, plays: DataFrame) -> DataFrame:
    """Merge new plays (``userid``, ``ts``) into existing sessions and return the resulting sessions.

    Intervals that start in the same 30-minute bucket always share a session and are pre-aggregated,
    so the window functions process at most 48 rows per user per day.
    """
    existing_intervals = sessions.select(
        "user_id",
        to_epoch_millis("started_at").alias("first"),
        to_epoch_millis("ended_at").alias("last"),
        "plays",
    )
    intervals = existing_intervals.union(plays.selectExpr("userid", "ts", "ts", "1L"))
    session_aggs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("plays").alias("plays"),
    )
    buckets = intervals.groupBy("user_id", floor_divide("first", SESSION_GAP_MS)).agg(
        *session_aggs
    )

    user_window = Window.partitionBy("user_id").orderBy("first")
    gap_ms = F.col("first") - F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = buckets.withColumn("opens", gap_ms > SESSION_GAP_MS).withColumn(
        "spell", F.count_if("opens").over(user_window)
    )
    merged_sessions = sessionized.groupBy("user_id", "spell").agg(*session_aggs)
    return merged_sessions.select(
        "user_id",
        from_epoch_millis_exact("first").alias("started_at"),
        from_epoch_millis_exact("last").alias("ended_at"),
        "plays",
    )
