"""Audience metrics: demographics, activity, platform usage and retention.

Windows partitioned by user hold at most one row per calendar day, regardless of the user's play count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.time import extract_weekday, month_start, utc_day, week_start
from starflow.operators.joins import join_broadcast_or_salted
from starflow.plans.star import PLAY_PAGE, distinct_events, filter_plays
from starflow.storage.scratch import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28

# Free-to-paid conversion funnel: maps each step's output column to its event filter.
FUNNEL_STEPS = {
    "free_play_ts": f"page = '{PLAY_PAGE}' AND level = 'free'",
    "offer_ts": "page = 'Upgrade'",
    "confirm_ts": "page = 'ConfirmUpgrade'",
    "paid_play_ts": f"page = '{PLAY_PAGE}' AND level = 'paid'",
}


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays and listeners for all 168 hours of the week, including hours with no plays."""
    counts = facts.groupBy(
        extract_weekday("start_time").alias("weekday"),
        F.hour("start_time").alias("hour"),
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    spine = facts.sparkSession.range(0, 7 * 24, 1, 1).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    hourly = spine.join(F.broadcast(counts), spine.columns, "left").fillna(0)
    return hourly.withColumn(
        "share",
        F.zeroifnull(F.try_divide("plays", F.sum("plays").over(Window.partitionBy()))),
    )


def audience_cube(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated plays by month, level and gender, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: month (4), level (2), gender (1).
    """
    dimensions = ("month_start", "level", "gender")
    month = month_start(utc_day("ts")).alias("month_start")
    plays = distinct_events(
        filter_plays(events), month, "level", "gender", "userid", "sessionid", "length"
    )
    # Pre-aggregate by session because the cube replicates each input row for every grouping set.
    session_totals = plays.groupBy(*dimensions, "userid", "sessionid").agg(
        F.count("*").alias("plays"), F.sum("length").alias("seconds")
    )
    totals = session_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.count_distinct("sessionid").alias("sessions"),
        F.zeroifnull(F.sum("seconds")).cast("bigint").alias("seconds"),
    )
    return totals.select(
        "rolled_up", *dimensions, "plays", "listeners", "sessions", "seconds"
    )


def listener_profiles(facts: DataFrame) -> DataFrame:
    """Compute each user's listening counts, active days, longest streak and most played artist."""
    facts = materialize(
        facts.select("user_id", "start_time", "song_id", "artist_id", "session_id")
    )
    user_counts = facts.groupBy("user_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("session_id").alias("sessions"),
    )
    artist_stats = (
        facts.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("artists"),
            F.expr("min(struct(-count, artist_id)).artist_id AS top_artist_id"),
        )
    )
    daily_plays = facts.groupBy(
        "user_id", F.col("start_time").cast("date").alias("day")
    ).agg(
        F.count("*").alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(user_window)).eqNullSafe(1)
    streak_starts = daily_plays.withColumn(
        "start", F.when(~is_consecutive, F.col("day"))
    )
    streaks = streak_starts.withColumn("start", F.max("start").over(user_window))
    activity_stats = streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.count("*").cast("int").alias("active_days"),
        F.max(F.datediff("day", "start") + 1).alias("longest_streak"),
    )
    columns = "user_id plays songs artists sessions first_play last_play active_days longest_streak top_artist_id"
    return (
        activity_stats.join(user_counts, "user_id")
        .join(artist_stats, "user_id")
        .select(*columns.split())
    )


def active_listeners(events: DataFrame) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active listeners for each day with a play.

    Each active day starts an interval that ends at the user's next active day, capped at 28 days. A
    user's intervals never overlap, so sums can replace a distinct count per window.
    """
    user_days = (
        filter_plays(events, "userid")
        .select("userid", utc_day("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    spans = user_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(MONTH_DAYS)
        ).alias("span"),
        F.isnull(F.lag("day").over(user_window)).alias("is_new"),
    )
    exploded = (
        spans.groupBy(*spans.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, span - 1)) AS age")
    )
    totals = exploded.groupBy(F.expr("day + age AS day")).agg(
        F.expr("sum(IF(age = 0, count, 0)) AS daily"),
        F.expr(f"sum(IF(age < {WEEK_DAYS}, count, 0)) AS weekly"),
        F.expr("sum(count) AS monthly"),
        F.expr("sum(IF(age = 0 AND is_new, count, 0)) AS new_listeners"),
    )
    return totals.filter("daily > 0").withColumn(
        "stickiness", F.col("daily") / F.col("monthly")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first play."""
    user_weeks = (
        filter_plays(events, "userid")
        .select("userid", week_start(utc_day("ts")).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.dropna().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    retained = cohorts.groupBy(
        "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
    ).count()
    retention_curves = retained.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("weeks_since", "count"))).alias(
            "users"
        ),
        F.expr("cohort_week + 7 * max(weeks_since) AS last_week"),
    )
    # The unpartitioned window is safe because there is only one row per calendar week.
    horizons = retention_curves.selectExpr(
        "*", "int(datediff(max(last_week) OVER (), cohort_week) div 7) AS weeks"
    )
    return horizons.selectExpr(
        "*", "explode(sequence(0, weeks)) AS weeks_since"
    ).selectExpr(
        "cohort_week",
        "weeks_since",
        "users[0] AS cohort_size",
        "zeroifnull(users[weeks_since]) AS active_users",
        "active_users / cohort_size AS retention",
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return each free-tier user's first timestamp for each of ``FUNNEL_STEPS``, at or after the previous step."""
    events = events.filter("userid IS NOT NULL").withColumnRenamed("userid", "user_id")
    step_names = list(FUNNEL_STEPS)
    funnel = (
        events.filter(FUNNEL_STEPS[step_names[0]])
        .groupBy("user_id")
        .agg(F.min("ts").alias(step_names[0]))
    )
    for prev_step, step in zip(step_names, step_names[1:]):
        funnel = materialize(funnel)
        eligible_users = funnel.select("user_id", prev_step).dropna()
        candidates = join_broadcast_or_salted(
            events.filter(FUNNEL_STEPS[step]).select("user_id", "ts"),
            eligible_users,
            ["user_id"],
        )
        step_times = (
            candidates.filter(F.col("ts") >= F.col(prev_step))
            .groupBy("user_id")
            .agg(F.min("ts").alias(step))
        )
        funnel = funnel.join(step_times, "user_id", "left")
    return funnel.withColumn(
        "steps_reached", F.size(F.array_compact(F.array(*step_names)))
    )


def platform_usage(events: DataFrame) -> DataFrame:
    """Aggregate weekly traffic and errors by platform, the token after the user agent's first parenthesis."""
    platform_token = F.lower(F.regexp_extract("useragent", r"^[^(]*+\(([A-Za-z]+)", 1))
    deduped_events = distinct_events(
        events, platform_token.alias("word"), "page", "userid", "status"
    )
    platform = F.expr("coalesce(nullif(word, ''), 'unknown') AS platform")
    usage = deduped_events.groupBy(
        week_start(utc_day("ts")).alias("week_start"), platform
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_distinct("userid").alias("users"),
        F.count_if(F.col("status") >= 400).alias("errors"),
    )
    return usage.withColumn("error_rate", F.col("errors") / F.col("events"))
