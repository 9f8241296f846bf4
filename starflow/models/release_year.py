"""Impute release years that are missing from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.scratch import materialize

# Grouping columns for mean imputation, from most to least specific.
_PEER_GROUPS = ("artist_id", "artist_name")


def impute_release_year(songs: DataFrame) -> DataFrame:
    """Return each song's known year and a prediction from the mean year of the artist's other songs.

    If the artist ID has no other songs with a year, fall back to the artist name and then to the
    whole catalog. All means are leave-one-out, so the error on known years estimates the error on
    missing years without target leakage.
    """
    known_year = F.expr("max(year) FILTER (WHERE year > 0) AS known_year")
    catalog = materialize(
        songs.groupBy("song_id").agg(
            known_year, *(F.min(name).alias(name) for name in _PEER_GROUPS)
        )
    )
    totals = F.struct(
        F.sum("known_year").alias("years"), F.count("known_year").alias("songs")
    )
    with_totals = catalog
    for group in _PEER_GROUPS:
        group_totals = catalog.groupBy(group).agg(totals.alias(f"by_{group}"))
        with_totals = join_broadcast_or_salted(
            with_totals, group_totals, [group], "left", keys_from=catalog
        )
    with_totals = with_totals.withColumn("by_catalog", catalog.agg(totals).scalar())
    means = (
        f"try_divide(by_{group}.years - zeroifnull(known_year), by_{group}.songs - int(known_year IS NOT NULL))"
        for group in (*_PEER_GROUPS, "catalog")
    )
    return with_totals.selectExpr(
        "song_id",
        "known_year",
        f"int(rint(coalesce({', '.join(means)}))) AS predicted_year",
    )
