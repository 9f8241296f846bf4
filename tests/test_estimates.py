"""Validate approximate and heuristic reports against exact DuckDB results on the sample data."""

from __future__ import annotations

from collections import Counter

import pytest

from starflow.analytics import jobs
from starflow.analytics.sketches import artist_listeners, summarize_artist_days
from tests.support import row_multiset, connect_duckdb

PLAYS_FROM_CLAUSE = "staging_events WHERE page = 'NextSong' AND artist IS NOT NULL"


@pytest.fixture
def ask(data_dir):
    return lambda query: connect_duckdb(data_dir).sql(query).fetchall()


def test_listener_estimates_are_within_tolerance_and_play_counts_are_exact(
    spark, data_dir, ask
):
    expected = ask(
        f"""SELECT artist, coalesce(strftime(epoch_ms(ts), '%Y-%m'), 'all'), count(*), count(DISTINCT userid)
        FROM {PLAYS_FROM_CLAUSE} AND userid IS NOT NULL GROUP BY artist, ROLLUP (strftime(epoch_ms(ts), '%Y-%m'))"""
    )
    actual = sorted(
        row_multiset(jobs.approx_artist_listeners(spark, data_dir)).elements()
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in sorted(expected)
    ]


def test_daily_sketches_stay_small_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "'NextSong' AS page",
        "'Alpha' AS artist",
        "id % 400000 AS userid",
        "id * 1000 AS ts",
    )
    summaries = summarize_artist_days(events)
    assert all(len(row.listeners) < 10_000 for row in summaries.collect())
    assert [
        row.listeners for row in artist_listeners(summaries).collect()
    ] == pytest.approx([400_000] * 2, rel=0.03)


def test_session_percentile_rank_error_is_within_half_a_percent(spark, data_dir, ask):
    sessions_sql = """SELECT date_trunc('week', epoch_ms(min(ts)))::DATE AS w, max(ts) - min(ts) AS d
        FROM staging_events GROUP BY sessionid"""
    durations_by_week = dict(ask(f"SELECT w, list(d) FROM ({sessions_sql}) GROUP BY w"))
    rows = jobs.approx_session_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(durations_by_week)
    for week, percentile, count, duration in rows:
        assert (
            count == len(durations_by_week[week])
            and duration in durations_by_week[week]
        )
        assert (
            100 * sum(other < duration for other in durations_by_week[week]) / count
            <= percentile + 0.5
        )
        assert (
            100 * sum(other <= duration for other in durations_by_week[week]) / count
            >= percentile - 0.5
        )


def test_heavy_hitters_are_exactly_the_songs_meeting_share_threshold(
    spark, data_dir, ask
):
    expected = ask(
        f"""SELECT artist, song, count(*) AS n, sum(count(*)) OVER () AS total
        FROM {PLAYS_FROM_CLAUSE} AND song IS NOT NULL GROUP BY artist, song QUALIFY n * 500 >= total"""
    )
    assert expected and row_multiset(
        jobs.approx_heavy_songs(spark, data_dir)
    ) == Counter(expected)


def test_artist_communities_have_high_modularity(spark, data_dir, ask):
    edges = ask(
        f"""SELECT artist, lead(artist) OVER (PARTITION BY sessionid ORDER BY ts, artist) AS next
        FROM (SELECT DISTINCT sessionid, ts, artist FROM {PLAYS_FROM_CLAUSE}) QUALIFY artist <> next"""
    )
    rows = jobs.artist_communities(spark, data_dir).collect()
    community_by_artist = {row.artist: row.community for row in rows}
    assert {row.artist: row.strength for row in rows} == Counter(
        artist for edge in edges for artist in edge
    )
    assert all(
        label <= artist and community_by_artist[label] == label
        for artist, label in community_by_artist.items()
    )
    volumes = Counter(community_by_artist[artist] for edge in edges for artist in edge)
    intra_community_fraction = sum(
        community_by_artist[a] == community_by_artist[b] for a, b in edges
    ) / len(edges)
    assert (
        intra_community_fraction
        - sum((volume / (2 * len(edges))) ** 2 for volume in volumes.values())
        >= 0.3
    )
