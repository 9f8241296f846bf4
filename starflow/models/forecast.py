"""Top-down forecast of daily plays per location.

Most locations have too few plays to estimate their own weekly seasonality, so the total is forecast per
weekday and allocated by each location's share of plays. Both use exponential decay to favor recent days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import DAY_MS, floor_divide, midnight_millis
from starflow.plans.star import filter_plays
from starflow.storage.scratch import materialize


def forecast_daily_plays(
    events: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 14,
    half_life_days: float = 28,
) -> DataFrame:
    """Return forecast and actual plays per location for ``horizon_days`` from the cutoff, fitted on earlier data."""
    offset = (floor_divide("ts", DAY_MS) - midnight_millis(cutoff) // DAY_MS).alias(
        "offset"
    )
    daily_plays = materialize(
        filter_plays(events, "location")
        .groupBy("location", offset)
        .agg(F.count("*").alias("plays"))
    )
    decay = 0.5 ** (1 / half_life_days)
    history = daily_plays.filter("offset < 0")
    # Sum as decimals, because a sum of doubles depends on row order.
    weighted_plays = F.sum(
        (F.col("plays") * F.pow(decay, -F.col("offset"))).cast("decimal(28,12)")
    ).cast("double")

    weekday_totals = (
        history.groupBy(F.pmod("offset", 7))
        .agg(weighted_plays, -F.min("offset"))
        .collect()
    )
    history_days = max((age for _, _, age in weekday_totals), default=0)
    rates = _weekday_rates(
        {weekday: plays for weekday, plays, _ in weekday_totals}, history_days, decay
    )

    location_totals = history.groupBy("location").agg(weighted_plays.alias("weighted"))
    daily_rates = F.posexplode(
        F.lit([rates[day % 7] for day in range(horizon_days)])
    ).alias("offset", "rate")
    forecasts = location_totals.select("*", daily_rates).join(
        daily_plays, ["location", "offset"], "left"
    )
    return forecasts.select(
        "location",
        F.date_add(F.lit(cutoff), F.col("offset").cast("int")).alias("day"),
        (F.col("weighted") * F.col("rate")).alias("forecast_plays"),
        F.zeroifnull("plays").alias("actual_plays"),
    )


def _weekday_rates(
    weighted_plays: dict[int, float], history_days: int, decay: float
) -> list[float]:
    """Return the expected plays per weighted historical play for each of the seven days starting at the cutoff.

    Weekdays that the history is too short to cover get the mean rate of the others.
    """
    total = sum(weighted_plays.values())
    if total == 0:
        return [0.0] * 7
    rates = {}
    for weekday in range(7):
        if occurrences := (history_days + weekday) // 7:
            weight_sum = (
                decay ** (7 - weekday)
                * (1 - decay ** (7 * occurrences))
                / (1 - decay**7)
            )
            rates[weekday] = weighted_plays.get(weekday, 0) / weight_sum / total
    return [
        rates.get(weekday, sum(rates.values()) / len(rates)) for weekday in range(7)
    ]
