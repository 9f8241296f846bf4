"""Tests that each model beats a naive baseline on held-out data without data leakage."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.models import (
    embeddings,
    forecast,
    jobs,
    lapse,
    matcher,
    recommender,
    release_year,
    segments,
)
from starflow.plans.star import play_facts
from starflow.sources.staged import read_staging_tables, read_staged_events
from tests.support import (
    LARGE_DATA_CONF,
    at,
    row_multiset,
    connect_duckdb,
    event,
    make_events_df,
    make_df,
    epoch_millis,
    settings,
    song,
    make_songs_df,
)

CUTOFF = str(jobs.DEFAULT_CUTOFF)


def area_under_curve(positives, negatives) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


@pytest.fixture
def earlier_events(spark, data_dir):
    return read_staged_events(spark, data_dir).filter(
        F.col("ts") < epoch_millis(CUTOFF)
    )


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, data_dir
):
    history, held_out = defaultdict(set), set()
    for user, song_id, start in row_multiset(
        play_facts(*read_staging_tables(spark, data_dir)),
        "user_id",
        "song_id",
        "start_time",
    ):
        if start < at(CUTOFF):
            history[user].add(song_id)
        else:
            held_out.add((user, song_id))
    listener_counts = Counter(
        song_id for songs in history.values() for song_id in songs
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline = {
        (user, song_id)
        for user in history
        for song_id in [s for s in ranked_songs if s not in history[user]][:10]
    }

    rows = jobs.recommend_songs(spark, data_dir).orderBy("user_id", "rank").collect()
    recommendations = {(row.user_id, row.song_id) for row in rows}
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(history) for rank in range(1, 11)
    ]
    assert len(recommendations) == len(rows) and all(
        s in listener_counts and s not in history[user] for user, s in recommendations
    )
    assert all(
        curr.rank == 1 or curr.score <= prev.score for prev, curr in zip(rows, rows[1:])
    )
    assert len(recommendations & held_out) > 1.3 * len(baseline & held_out)


def test_recommendations_depend_only_on_facts_before_cutoff(
    spark, data_dir, earlier_events
):
    expected = row_multiset(jobs.recommend_songs(spark, data_dir))
    with settings(spark, LARGE_DATA_CONF):
        facts = play_facts(
            earlier_events.repartition(3), read_staging_tables(spark, data_dir)[1]
        )
        assert row_multiset(recommender.recommend_songs(facts)) == expected


def test_recommends_remaining_songs_when_user_has_played_nearly_all(spark):
    rows = [(1, f"SO{i}", "AR1") for i in range(30)] + [
        (2, "SO0", "AR2"),
        (2, "rare", "AR2"),
    ]
    recommendations = recommender.recommend_songs(
        make_df(spark, "user_id bigint, song_id string, artist_id string", rows)
    ).collect()
    assert [row.song_id for row in recommendations if row.user_id == 1] == ["rare"]
    assert (
        len(
            {row.song_id for row in recommendations if row.user_id == 2}
            - {"SO0", "rare"}
        )
        == 10
    )


def test_niche_listeners_get_recommendations_within_their_genre(spark):
    rng = random.Random(0)
    genres = {"pop": (300, 100, 60), "folk": (30, 15, 12), "noise": (30, 15, 12)}
    rows = [
        (
            genre_index * 1000 + user,
            f"{genre} song {artist}",
            f"{genre} artist {artist}",
        )
        for genre_index, (
            genre,
            (num_artists, num_users, artists_per_user),
        ) in enumerate(genres.items())
        for user in range(num_users)
        for artist in rng.sample(range(num_artists), artists_per_user)
    ]
    recommendations = recommender.recommend_songs(
        make_df(spark, "user_id bigint, song_id string, artist_id string", rows), 5
    )
    rows = recommendations.filter("user_id >= 1000").collect()
    in_genre = [
        row.song_id.split()[0] == list(genres)[row.user_id // 1000] for row in rows
    ]
    assert len(in_genre) == 150 and np.mean(in_genre) >= 0.95


def test_lapse_risk_ranks_lapsed_users_higher_without_leakage(
    spark, data_dir, earlier_events
):
    rows = jobs.predict_lapse(spark, data_dir).collect()
    outcomes = connect_duckdb(data_dir).sql(
        f"""SELECT userid, count_if(day BETWEEN 0 AND 13) = 0
        FROM (SELECT *, epoch_ms(ts)::DATE - DATE '{CUTOFF}' AS day FROM staging_events)
        WHERE page = 'NextSong' AND userid IS NOT NULL GROUP BY userid HAVING bool_or(day BETWEEN -28 AND -1)"""
    )
    assert {row.user_id: row.lapsed for row in rows} == dict(outcomes.fetchall())
    assert (
        area_under_curve(
            *(
                [row.risk for row in rows if row.lapsed is outcome]
                for outcome in (True, False)
            )
        )
        >= 0.66
    )
    history_only_rows = lapse.predict_lapse(
        earlier_events, jobs.DEFAULT_CUTOFF
    ).collect()
    assert {row.user_id: row.risk for row in history_only_rows} == pytest.approx(
        {row.user_id: row.risk for row in rows}
    )


def test_lapse_risk_defaults_to_half_without_training_data(spark):
    events = make_events_df(
        spark,
        [event(ts=epoch_millis(CUTOFF) - 1), event(ts=epoch_millis("2021-02-22"))],
    )
    assert row_multiset(lapse.predict_lapse(events, jobs.DEFAULT_CUTOFF)) == Counter(
        [(1, 0.5, True)]
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data_dir, earlier_events
):
    plays_sql = "SELECT location, epoch_ms(ts)::DATE FROM staging_events WHERE page = 'NextSong' AND location IS NOT NULL"
    actual = Counter(connect_duckdb(data_dir).sql(plays_sql).fetchall())
    rows = jobs.forecast_daily_plays(spark, data_dir).collect()
    assert len(rows) == 14 * len(
        {location for location, day in actual if day < jobs.DEFAULT_CUTOFF}
    )
    assert all(row.actual_plays == actual[row.location, row.day] for row in rows)

    def predict_seasonal_naive(row) -> int:
        return actual[
            row.location,
            row.day
            - datetime.timedelta(weeks=1 + (row.day - jobs.DEFAULT_CUTOFF).days // 7),
        ]

    predicted, baseline, observed = np.array(
        [
            (row.forecast_plays, predict_seasonal_naive(row), row.actual_plays)
            for row in rows
        ]
    ).T
    assert np.linalg.norm(predicted - observed) < 0.85 * np.linalg.norm(
        baseline - observed
    )
    assert predicted.sum() == pytest.approx(observed.sum(), rel=0.15)
    history_only_rows = forecast.forecast_daily_plays(
        earlier_events, jobs.DEFAULT_CUTOFF
    ).collect()
    assert {row[:2]: row.forecast_plays for row in history_only_rows} == pytest.approx(
        {row[:2]: row.forecast_plays for row in rows}
    )


@pytest.mark.parametrize("history_days", [7, 10, 30])
def test_forecast_is_exact_for_stable_weekly_seasonality(spark, history_days):
    days = [
        jobs.DEFAULT_CUTOFF + datetime.timedelta(offset)
        for offset in range(-history_days, 14)
    ]
    events = make_events_df(
        spark,
        [
            event(ts=epoch_millis(str(day)), location="A")
            for day in days
            for _ in range(day.isoweekday())
        ],
    )
    rows = forecast.forecast_daily_plays(events, jobs.DEFAULT_CUTOFF).collect()
    assert len(rows) == 14 and [row.forecast_plays for row in rows] == pytest.approx(
        [row.actual_plays for row in rows]
    )


def test_segments_are_compact_and_centroid_distances_are_exact(spark, data_dir):
    profiles = defaultdict(lambda: np.zeros(8))
    plays_sql = "SELECT DISTINCT userid, epoch_ms(ts) FROM staging_events WHERE page = 'NextSong' AND userid IS NOT NULL"
    for user, time in connect_duckdb(data_dir).sql(plays_sql).fetchall():
        profiles[user][time.hour // 3] += 1
    rows = jobs.segment_listeners(spark, data_dir).collect()
    assert {row.user_id: row.plays for row in rows} == {
        user: counts.sum() for user, counts in profiles.items()
    }

    points = np.array([profiles[row.user_id] / row.plays for row in rows])
    labels = np.array([row.segment for row in rows])
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances == distances.min(axis=0)) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.5 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("different", [1, 3, 4, 6])
def test_all_segments_are_used_given_enough_distinct_profiles(spark, different):
    hour_buckets = [0] * 200 + list(range(different))
    events = make_events_df(
        spark,
        [
            event(userid=user, ts=bucket * 3 * 3_600_000)
            for user, bucket in enumerate(hour_buckets)
        ],
    )
    assert len(row_multiset(segments.segment_listeners(events), "segment")) == min(
        different, 4
    )


def test_release_year_imputation_beats_median_baseline(spark, data_dir):
    actual, predicted = np.array(
        jobs.impute_release_year(spark, data_dir).dropna().drop("song_id").collect()
    ).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.35 * np.abs(actual - np.median(actual)).mean()
    )


def test_release_year_imputation_is_leave_one_out(spark):
    def predict(*songs) -> dict:
        return dict(
            row_multiset(
                release_year.impute_release_year(make_songs_df(spark, list(songs))),
                "song_id",
                "predicted_year",
            ).keys()
        )

    assert predict(song(year=1990), song(year=1980), song(song_id="SO2", year=0)) == {
        "SO1": None,
        "SO2": 1990,
    }
    assert predict(
        song(year=1990),
        song(song_id="SO2", year=2000),
        song(song_id="namesake", artist_id="AR2"),
        song(song_id="stranger", artist_id=None, artist_name=None, year=1950),
    ) == {"SO1": 2000, "SO2": 1990, "namesake": 1995, "stranger": 1995}


def test_consecutive_songs_in_held_out_sessions_have_closer_embeddings(spark, data_dir):
    facts = play_facts(*read_staging_tables(spark, data_dir))
    is_before_cutoff = F.col("start_time").cast("date") < jobs.DEFAULT_CUTOFF
    embeddings_df = embeddings.song_embeddings(facts.filter(is_before_cutoff))
    vectors = {song_id: np.array(vector) for song_id, vector in embeddings_df.collect()}
    assert set(vectors) == {
        song_id
        for (song_id,) in row_multiset(facts.filter(is_before_cutoff), "song_id")
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    held_out = [
        row
        for row in sorted(
            row_multiset(
                facts.filter(~is_before_cutoff), "session_id", "start_time", "song_id"
            )
        )
        if row[2] in vectors
    ]
    song_ids, next_ids = zip(
        *(
            (a[2], b[2])
            for a, b in zip(held_out, held_out[1:])
            if a[0] == b[0] and a[1] != b[1]
        )
    )

    def cosine_similarities(other_ids) -> list[float]:
        return [vectors[a] @ vectors[b] for a, b in zip(song_ids, other_ids) if a != b]

    assert (
        area_under_curve(
            cosine_similarities(next_ids),
            cosine_similarities(random.Random(0).sample(next_ids, len(next_ids))),
        )
        >= 0.65
    )
    nearest_id = max(
        set(vectors) - {song_ids[0]},
        key=lambda other_id: vectors[other_id] @ vectors[song_ids[0]],
    )
    assert (
        embeddings.nearest_songs(embeddings_df, song_ids[0]).first().song_id
        == nearest_id
    )


def test_matcher_links_typos_but_not_songs_missing_from_catalog(spark, data_dir):
    events, songs = read_staging_tables(spark, data_dir)
    ids_by_name = defaultdict(set)
    for artist, title, song_id in row_multiset(
        songs, "artist_name", "title", "song_id"
    ):
        ids_by_name[artist, title].add(song_id)
    played_names = sorted(
        name
        for name in row_multiset(events.filter("page = 'NextSong'"), "artist", "song")
        if name in ids_by_name and all(name)
    )
    held_out = random.Random(0).sample(played_names, 300)

    # Synthetic data: transpose two characters in some titles and remove other songs from the catalog.
    typos = {
        (artist, title[1] + title[0] + title[2:]): (artist, title)
        for artist, title in held_out[:200]
        if len(title) > 1
    }
    typo_lookup = make_df(
        spark,
        "artist string, song string, typo string",
        [(*name, typo) for (_, typo), name in typos.items()],
    )
    removed_songs = make_df(spark, "artist_name string, title string", held_out[200:])
    links = matcher.link_plays(
        events.join(typo_lookup, ["artist", "song"], "left").withColumn(
            "song", F.coalesce("typo", "song")
        ),
        songs.join(removed_songs, removed_songs.columns, "left_anti"),
    ).collect()

    assert (
        np.mean(
            [
                row.song_id in ids_by_name[typos[row[:2]]]
                for row in links
                if row[:2] in typos
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([row.song_id is None for row in links if row[:2] in held_out[200:]])
        >= 0.95
    )


def test_candidates_include_all_songs_with_same_artist_and_similar_duration(
    spark, large_data_plans
):
    # Synthetic data: a title with one word replaced, by an artist with several songs of similar duration.
    listings = [
        ("blue morning", 200),
        ("red river", 200),
        ("green hill", 201),
        ("long night", 300),
    ]
    catalog = make_df(
        spark,
        "listing_id bigint, name_id bigint, plain_artist string, plain_song string, duration bigint",
        [(i, i, "band", *listing) for i, listing in enumerate(listings)],
    )
    probes = make_df(
        spark,
        "probe_id bigint, played_name_id bigint, plain_artist string, plain_song string, length bigint",
        [(9, 9, "band", "blue daybreak", 200)],
    )
    assert row_multiset(
        matcher._find_candidates(probes, catalog), "listing_id"
    ) == Counter([(0,), (1,), (2,)])


def test_matcher_reports_all_unmatched_plays_and_links_suffixed_or_null_names(
    spark, data_dir
):
    events, songs = read_staging_tables(spark, data_dir)
    plays = events.filter("page = 'NextSong'")
    catalog_names = (
        songs.groupBy("artist_name", "title")
        .agg(F.collect_set("song_id"))
        .toDF("artist", "song", "ids")
    )
    play_keys = plays.select("artist", "song", "length").dropna().distinct()
    matched = sorted(play_keys.join(catalog_names, ["artist", "song"]).collect())

    # Synthetic data: extra plays of catalog songs, each with a title suffix, a null artist or a null title.
    corruptions = [
        lambda row: (row.artist, f"{row.song} (Mono)"),
        lambda row: (None, row.song),
        lambda row: (row.artist, None),
    ]
    ground_truth = [
        {
            (*corrupt(row), int(row.length)): row.ids
            for row in random.Random(0).sample(matched, 100)
        }
        for corrupt in corruptions
    ]
    corrupted_keys = [key for ids_by_key in ground_truth for key in ids_by_key]
    corrupted_events = [
        event(**dict(zip(play_keys.columns, key)), sessionid=-i)
        for i, key in enumerate(corrupted_keys)
    ]
    plays = plays.union(make_events_df(spark, corrupted_events))
    links = matcher.link_plays(plays, songs).collect()

    unmatched = (
        plays.join(catalog_names, ["artist", "song"], "left_anti")
        .select("artist", "song", "length")
        .distinct()
    )
    assert Counter(row[:3] for row in links) == row_multiset(unmatched)
    for expected_ids, min_accuracy in zip(ground_truth, (0.95, 0.9, 0.7)):
        predictions = [row for row in links if row[:3] in expected_ids]
        assert (
            np.mean([row.song_id in expected_ids[row[:3]] for row in predictions])
            >= min_accuracy
        )
