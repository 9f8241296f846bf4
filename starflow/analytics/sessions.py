"""Session analytics: summaries, song transitions, skip rates and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.time import (
    SECOND_MS,
    from_epoch_millis_exact,
    floor_divide,
    from_epoch_seconds,
)
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import with_adjacent_row
from starflow.plans.star import PLAY_PAGE, SONG_JOIN_KEYS, distinct_events, filter_plays
from starflow.storage.scratch import materialize

HOUR_SECONDS = 3600
MAX_PLAY_SECONDS = 86400


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, start time, duration, counts, and entry and exit pages."""
    page_view = F.struct("ts", "iteminsession", "page")
    deduped_events = distinct_events(
        events, "sessionid", "userid", "iteminsession", "page"
    )
    return deduped_events.groupBy(F.col("sessionid").alias("session_id")).agg(
        F.min("userid").alias("user_id"),
        from_epoch_millis_exact(F.min("ts")).alias("started_at"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"),
        F.count("*").alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min(page_view)["page"].alias("entry_page"),
        F.max(page_view)["page"].alias("exit_page"),
    )


def plays_with_next(events: DataFrame) -> DataFrame:
    """Return deduplicated plays with non-null song keys, adding the session's following play as ``next``."""
    order_by = ("ts", *SONG_JOIN_KEYS)
    plays = (
        filter_plays(events, *SONG_JOIN_KEYS).select("sessionid", *order_by).distinct()
    )
    return with_adjacent_row(plays, "sessionid", order_by, "next", keys_from=events)


def song_transitions(events: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive songs in a session."""
    transitions = (
        plays_with_next(events)
        .filter("next IS NOT NULL")
        .selectExpr(
            "artist AS from_artist",
            "song AS from_song",
            "next.artist AS to_artist",
            "next.song AS to_song",
        )
    )
    counts = materialize(
        transitions.groupBy(*transitions.columns).agg(F.count("*").alias("transitions"))
    )
    source_keys = ["from_artist", "from_song"]
    source_totals = counts.groupBy(*source_keys).agg(
        F.sum("transitions").alias("departures")
    )
    return join_broadcast_or_salted(counts, source_totals, source_keys).selectExpr(
        *counts.columns, "transitions / departures AS probability"
    )


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate. A play is skipped if the next one starts before its halfway point.

    Only plays with a positive length and a later play in the same session count toward the rate.
    """
    plays = (
        filter_plays(events)
        .select("sessionid", "ts", *SONG_JOIN_KEYS, "length")
        .distinct()
    )
    with_next = with_adjacent_row(
        plays, "sessionid", ["ts"], "next", keys_from=events
    ).dropna(subset=SONG_JOIN_KEYS)
    is_skipped = F.expr(
        f"IF(length > 0, next.ts - ts < length * {SECOND_MS // 2}, NULL)"
    )
    counts = with_next.groupBy(*SONG_JOIN_KEYS).agg(
        F.count("*").alias("listens"),
        F.count(is_skipped).alias("judged"),
        F.count_if(is_skipped).alias("skipped"),
    )
    return counts.withColumn("skip_rate", F.try_divide("skipped", "judged"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent plays, the second the peak occurred and total seconds played.

    Uses a sweep line: plays are split at hour boundaries and converted to +1/-1 deltas, so each hour
    is processed independently over at most 3,601 rows.
    """
    valid_plays = filter_plays(events).filter(
        F.col("length").between(1, MAX_PLAY_SECONDS)
    )
    intervals = (
        valid_plays.select("sessionid", "ts", F.col("length").cast("bigint"))
        .distinct()
        .withColumn("start", floor_divide("ts", SECOND_MS))
        .selectExpr("start", "start + length AS stop")
    )
    hours_expr = (
        f"sequence(start - pmod(start, {HOUR_SECONDS}), stop - 1, {HOUR_SECONDS})"
    )
    endpoints = intervals.selectExpr("*", f"explode({hours_expr}) AS hour").selectExpr(
        "hour",
        f"stack(2, greatest(start, hour), 1, least(stop, hour + {HOUR_SECONDS}), -1) AS (second, change)",
    )
    deltas = endpoints.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    concurrency = deltas.withColumn(
        "playing", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    )
    peaks = concurrency.groupBy("hour").agg(
        F.max("playing").alias("peak_plays"),
        F.expr("min(struct(-playing, second)).second AS second"),
        F.expr("sum(change * (hour - second)) AS play_seconds"),
    )
    return peaks.select(
        from_epoch_seconds("hour").alias("hour_start"),
        "peak_plays",
        from_epoch_seconds("second").alias("peak_at"),
        "play_seconds",
    )
