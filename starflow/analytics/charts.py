"""Song and artist rankings and play shares, computed from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.time import month_start, week_start
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import number_rows, running_total, top_per_group
from starflow.storage.scratch import materialize


def top_songs(facts: DataFrame, songs: DataFrame, size: int = 100) -> DataFrame:
    """Return the most played songs with title, artist and listener count. Ties are broken by lowest song ID."""
    order_by = (F.desc("plays"), "song_id")
    song_stats = facts.groupBy("song_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )
    chart = (
        song_stats.orderBy(*order_by)
        .limit(size)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )
    enriched = (
        songs.join(F.broadcast(chart), "song_id")
        .groupBy(*chart.columns)
        .agg(F.min("title").alias("title"), F.min("artist_name").alias("artist_name"))
    )
    return enriched.select(
        "rank", "song_id", "title", "artist_name", "plays", "listeners", "paid_plays"
    )


def weekly_song_chart(facts: DataFrame, size: int = 40) -> DataFrame:
    """Return each week's top songs with their position in the previous week's full ranking and weeks on chart."""
    weekly = facts.groupBy(week_start("start_time").alias("week_start"), "song_id").agg(
        F.count("*").alias("plays")
    )
    ranking = number_rows(
        weekly, ["week_start"], [F.desc("plays"), "song_id"], "position"
    )
    prev_ranking = ranking.selectExpr(
        "week_start + 7 AS week_start", "song_id", "position AS previous_position"
    )
    chart = ranking.filter(F.col("position") <= size).join(
        prev_ranking, ["week_start", "song_id"], "left"
    )
    return chart.select(
        "week_start",
        F.col("position").cast("int"),
        "song_id",
        "plays",
        F.col("previous_position").cast("int"),
        F.row_number()
        .over(Window.partitionBy("song_id").orderBy("week_start"))
        .alias("weeks_on_chart"),
    )


def top_artists_by_location(facts: DataFrame, size: int = 5) -> DataFrame:
    """Return the most played artists per location. ``lift`` is the ratio of local to overall play share."""
    counts = materialize(
        facts.filter("location IS NOT NULL")
        .groupBy("location", "artist_id")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    per_location = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    per_artist = counts.groupBy("artist_id").agg(F.sum("plays").alias("artist_plays"))
    total_plays = counts.agg(F.sum("plays")).scalar()

    top_artists = top_per_group(
        counts, ["location"], [F.desc("plays"), "artist_id"], size
    ).join(per_location, "location")
    lift = (F.col("plays") / F.col("location_plays")) / (
        F.col("artist_plays") / total_plays
    )
    return join_broadcast_or_salted(
        top_artists, per_artist, ["artist_id"], keys_from=counts
    ).select("location", "rank", "artist_id", "plays", "listeners", lift.alias("lift"))


def artist_play_share(facts: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of plays.

    ``play_share`` weights plays equally and ``listener_share`` weights users equally. ``cumulative_share``
    is the running total of ``play_share`` within the month, in descending order of plays.
    """
    month = month_start("start_time").alias("month_start")
    user_artist_plays = materialize(
        facts.groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    )
    per_user = user_artist_plays.groupBy("month_start", "user_id").agg(
        F.sum("plays").alias("user_plays")
    )
    per_month = per_user.groupBy("month_start").agg(
        F.sum("user_plays").alias("all_plays"), F.count("*").alias("all_users")
    )
    per_artist = (
        join_broadcast_or_salted(
            user_artist_plays, per_user, ["month_start", "user_id"]
        )
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.expr("sum(plays / user_plays) AS attention"),
        )
    )
    cumulative = running_total(
        per_artist,
        ["month_start"],
        [F.desc("plays"), "artist_id"],
        "plays",
        "plays_so_far",
    )
    # Safe to broadcast: one row per calendar month.
    return cumulative.join(F.broadcast(per_month), "month_start").selectExpr(
        "month_start",
        "artist_id",
        "plays",
        "plays / all_plays AS play_share",
        "attention / all_users AS listener_share",
        "plays_so_far / all_plays AS cumulative_share",
    )


def catalog_reach_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the share of songs played at least once per release decade. Unknown years map to a null decade."""
    release_years = songs.groupBy("song_id").agg(
        F.expr("max(year) FILTER (WHERE year > 0) AS year")
    )
    play_counts = release_years.join(
        facts.groupBy("song_id").count(), "song_id", "left"
    )
    per_decade = play_counts.groupBy(F.expr("year - year % 10 AS decade")).agg(
        F.count("*").alias("songs"),
        F.count("count").alias("played_songs"),
        F.zeroifnull(F.sum("count")).alias("plays"),
    )
    return per_decade.withColumn("reach", F.col("played_songs") / F.col("songs"))
