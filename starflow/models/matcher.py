"""Link unmatched plays to catalog songs, using a model trained on the matched plays.

Matched plays provide ground truth for duration and session context, but their names match exactly.
Training examples are therefore built from a quarter of the sessions by corrupting one name with a
typo, a suffix or a null, and the model learns to distinguish the true song from similar candidates.
Song statistics always come from the other sessions, so features are consistent between training
examples and unmatched plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import fingerprint, normalize_name
from starflow.models.fitting import predict_probability
from starflow.operators.edit_distance import edit_distance_join
from starflow.operators.joins import (
    join_skewed,
    join_broadcast_or_salted,
    prefilter_by_keys,
)
from starflow.operators.ordering import with_adjacent_row
from starflow.operators.relational import union_all
from starflow.plans.star import SONG_JOIN_KEYS, select_catalog_columns, filter_plays
from starflow.storage.scratch import materialize

# Maximum edit distance for a typo. Names that differ more can still match by word containment or duration.
_MAX_TYPO_EDITS = 2
# Tolerance in seconds for rounding differences between app and catalog durations.
_DURATION_TOLERANCE = 1

# Emit two rows per input row: one name is the blocking key (``agreed``), and the ``other`` may differ.
_BLOCKING_KEYS = """stack(2,
    IF(plain_artist IS NULL, NULL, xxhash64(0, plain_artist)), plain_song,
    IF(plain_song IS NULL, NULL, xxhash64(1, plain_song)), plain_artist
) AS (agreed, other)"""

# Model features comparing a probe (a played artist, title and length) with a catalog candidate.
_WORD_CONTAINMENT = "contains(' ' || {0} || ' ', ' ' || {1} || ' ') OR contains(' ' || {1} || ' ', ' ' || {0} || ' ')"
_NORMALIZED_EDIT_DISTANCE = (
    "levenshtein({0}, {1}) / greatest(length({0}), length({1}), 1)"
)
_NAME_FEATURES = (
    f"zeroifnull(IF({_WORD_CONTAINMENT}, 0, {_NORMALIZED_EDIT_DISTANCE}))",
    f"zeroifnull(IF({_WORD_CONTAINMENT}, {_NORMALIZED_EDIT_DISTANCE}, 0))",
)
_TOTAL_EDIT_DISTANCE = (
    "levenshtein(plain_artist, listed_artist) + levenshtein(plain_song, listed_song)"
)
_NAME_MISSING = "double(plain_artist IS NULL OR plain_song IS NULL)"
_AUXILIARY_FEATURES = (
    "zeroifnull(log1p(abs(length - duration)))",
    "double(length + duration IS NULL)",
    "zeroifnull(context)",
)
_FEATURES = (
    *(
        feature.format(f"plain_{name}", f"listed_{name}")
        for feature in _NAME_FEATURES
        for name in SONG_JOIN_KEYS
    ),
    f"zeroifnull(double({_TOTAL_EDIT_DISTANCE} <= {_MAX_TYPO_EDITS}))",
    *_AUXILIARY_FEATURES,
    # Interaction terms: duration and relative popularity matter more when a name is missing.
    *(
        f"{_NAME_MISSING} * {feature}"
        for feature in ("1", _AUXILIARY_FEATURES[0], "ln(renown / all_renown)")
    ),
)


def link_plays(
    events: DataFrame, songs: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return one row per unmatched artist, title and length, with its distinct ``plays`` count and best match.

    Any of the three may be null. ``confidence`` is the predicted probability of the best candidate, or
    null if there are no candidates. ``song_id`` is null unless the confidence reaches ``min_confidence``.
    """
    transitions = materialize(_count_transitions(events))
    catalog = materialize(_build_catalog(songs, transitions))
    probe_plays = materialize(_select_probe_plays(transitions, catalog))
    probes = materialize(_build_probes(probe_plays))
    candidates = materialize(_find_candidates(probes, catalog))

    popularity_totals = candidates.groupBy("probe_id").agg(
        F.sum("renown").alias("all_renown")
    )
    context = _context_scores(candidates, probe_plays, transitions)
    enriched = join_broadcast_or_salted(
        candidates, popularity_totals, ["probe_id"]
    ).join(context, ["probe_id", "name_id"], "left")
    features = f"array({', '.join(_FEATURES)}) AS features"
    pairs = materialize(
        enriched.selectExpr("probe_id", "song_id", "is_matched", "is_true", features)
    )
    training_pairs = pairs.filter("is_matched")
    unmatched_pairs = pairs.filter("NOT is_matched")
    scored = predict_probability(
        training_pairs,
        ["probe_id", "song_id"],
        "is_true",
        unmatched_pairs,
        penalty=0.001,
    )

    best_matches = scored.groupBy("probe_id").agg(
        F.expr("max(chance) AS confidence"),
        F.expr("min(struct(-chance, song_id)).song_id AS song_id"),
    )
    linked_song_id = F.when(
        F.col("confidence") >= min_confidence, F.col("song_id")
    ).alias("song_id")
    unmatched_probes = probes.filter("NOT is_matched").join(
        best_matches, "probe_id", "left"
    )
    return unmatched_probes.select(
        *SONG_JOIN_KEYS, "length", "plays", linked_song_id, "confidence"
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count distinct plays by artist, title, length, next artist and training split."""
    order_cols = ("ts", *SONG_JOIN_KEYS, "length")
    plays = filter_plays(events).select("sessionid", *order_cols).distinct()
    is_example = (F.pmod(F.hash("sessionid"), F.lit(4)) == 0).alias("is_example")
    return (
        with_adjacent_row(plays, "sessionid", order_cols, "next", keys_from=events)
        .groupBy(
            *SONG_JOIN_KEYS,
            "length",
            F.col("next.artist").alias("next_artist"),
            is_example,
        )
        .agg(F.count("*").alias("plays"))
        .withColumns(
            {
                "name_id": fingerprint(*SONG_JOIN_KEYS),
                "probe_id": fingerprint(*SONG_JOIN_KEYS, "length"),
            }
        )
    )


def _with_normalized_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"plain_{name}": F.nullif(normalize_name(F.col(name)), F.lit(""))
            for name in SONG_JOIN_KEYS
        }
    )


def _build_catalog(songs: DataFrame, transitions: DataFrame) -> DataFrame:
    """Deduplicate songs by name and duration. ``renown`` is the name's non-training play count plus one."""
    catalog_songs = select_catalog_columns(songs, "duration", "song_id")
    listings = catalog_songs.groupBy(*SONG_JOIN_KEYS, "duration").agg(
        F.min("song_id").alias("song_id")
    )
    play_counts = (
        transitions.filter("NOT is_example")
        .groupBy("name_id")
        .agg(F.sum("plays").alias("plays"))
    )
    id_cols = {
        "name_id": fingerprint(*SONG_JOIN_KEYS),
        "listing_id": fingerprint(*SONG_JOIN_KEYS, "duration"),
    }
    catalog = (
        listings.withColumns(id_cols)
        .join(play_counts, "name_id", "left")
        .withColumn("renown", F.zeroifnull("plays") + 1)
    )
    return _with_normalized_names(catalog).drop("plays", *SONG_JOIN_KEYS)


def _select_probe_plays(transitions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select all unmatched plays, plus the matched plays in the training split."""
    unmatched_ids = materialize(
        transitions.select("name_id").distinct().join(catalog, "name_id", "left_anti")
    )
    likely_unmatched = prefilter_by_keys(
        transitions.filter("NOT is_example"),
        unmatched_ids,
        ["name_id"],
        unmatched_ids.count(),
    )
    selected = transitions.filter("is_example").union(likely_unmatched)
    match_flags = unmatched_ids.withColumn("is_matched", F.lit(False))
    plays = join_broadcast_or_salted(selected, match_flags, ["name_id"], "left").fillna(
        True, "is_matched"
    )
    return plays.filter("is_example OR NOT is_matched")


def _build_probes(probe_plays: DataFrame) -> DataFrame:
    """Build one probe per name and length. Matched probes get a corrupted artist (25%) or title (75%)."""
    group_cols = (
        "probe_id",
        F.col("name_id").alias("played_name_id"),
        *SONG_JOIN_KEYS,
        "length",
        "is_matched",
    )
    probes = _with_normalized_names(
        probe_plays.groupBy(*group_cols).agg(F.sum("plays").alias("plays"))
    )
    corrupt_artist = _hash_bucket("which name", F.lit(4)) == 0
    should_corrupt = {
        "plain_artist": F.col("is_matched") & corrupt_artist,
        "plain_song": F.col("is_matched") & ~corrupt_artist,
    }
    return probes.withColumns(
        {
            name: F.when(condition, _corrupt_name(name)).otherwise(F.col(name))
            for name, condition in should_corrupt.items()
        }
    )


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    """Return a deterministic bucket number by hashing ``salt`` with the artist and title."""
    return F.pmod(F.hash(F.lit(salt), *SONG_JOIN_KEYS), num_buckets)


def _corrupt_name(column: str) -> Column:
    """Corrupt a name by adding a typo (60%), appending a word (20%) or setting it to null (20%)."""
    inserted_text = F.repeat(F.lit("q"), _hash_bucket("inserted", F.lit(2)))
    position = _hash_bucket("place", F.length(column) + 1) + 1
    num_removed = _hash_bucket("removed", F.lit(_MAX_TYPO_EDITS + 1))
    with_typo = F.overlay(column, inserted_text, position, num_removed)
    with_suffix = F.concat(
        column, F.lit(" "), F.repeat(F.lit("q"), _hash_bucket("suffix", F.lit(20)) + 1)
    )
    bucket = _hash_bucket("way", F.lit(5))
    return F.when(bucket < 3, with_typo).when(bucket == 3, with_suffix)


def _find_candidates(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find songs that match a probe exactly on one name and approximately on the other name or the duration."""
    probe_keys = probes.selectExpr("probe_id", "length", _BLOCKING_KEYS).dropna(
        subset="agreed"
    )
    catalog_keys = catalog.selectExpr("listing_id", "duration", _BLOCKING_KEYS).dropna(
        subset="agreed"
    )
    probe_names = probe_keys.drop("length").dropna()
    catalog_names = catalog_keys.drop("duration").dropna()
    candidate_sets = (
        edit_distance_join(
            probe_names,
            catalog_names.withColumnRenamed("other", "listed"),
            "agreed",
            "other",
            "listed",
            _MAX_TYPO_EDITS,
        ),
        _match_by_containment(probe_names, catalog_names),
        _match_by_containment(catalog_names, probe_names),
        _match_by_duration(probe_keys, catalog_keys),
    )
    pairs = union_all(
        df.select("probe_id", "listing_id") for df in candidate_sets
    ).distinct()
    songs = catalog.withColumnsRenamed(
        {f"plain_{name}": f"listed_{name}" for name in SONG_JOIN_KEYS}
    )
    candidates = pairs.join(probes, "probe_id").join(songs, "listing_id")
    return candidates.withColumn("is_true", F.col("name_id") == F.col("played_name_id"))


def _match_by_containment(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Match names to whole-word prefixes or suffixes of longer names. Few match, so prefilter before the join."""
    join_keys = ["agreed", "other"]
    return join_broadcast_or_salted(
        prefilter_by_keys(
            _trimmed_name_variants(longer), shorter, join_keys, shorter.count()
        ),
        shorter,
        join_keys,
    )


def _trimmed_name_variants(names: DataFrame) -> DataFrame:
    """Explode each ``other`` name into its whole-word prefixes and suffixes, excluding the full name."""
    words = F.split("other", " ")
    exploded = names.filter(F.size(words) > 1).withColumn(
        "kept", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    variants = (
        F.array_join(F.slice(words, start, F.col("kept")), " ")
        for start in (F.lit(1), -F.col("kept"))
    )
    return exploded.withColumn("other", F.explode(F.array(*variants))).drop("kept")


def _match_by_duration(probe_keys: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Match probes to songs that share a blocking key and have a duration within the tolerance."""
    lengths = f"explode(sequence(bigint(duration) - {_DURATION_TOLERANCE}, bigint(duration) + {_DURATION_TOLERANCE})) AS length"
    songs = catalog_keys.selectExpr("listing_id", "agreed", lengths)
    probes = probe_keys.select("probe_id", "agreed", F.col("length").cast("bigint"))
    return join_skewed(songs, probes, ["agreed", "length"])


def _context_scores(
    candidates: DataFrame, probe_plays: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Compute the fraction of a probe's plays whose next artist also follows the candidate in non-training sessions."""
    known_transitions = (
        transitions.filter("NOT is_example")
        .selectExpr("name_id", "next_artist", "true AS is_usual")
        .distinct()
    )
    pairs = candidates.select("probe_id", "name_id").distinct()
    return (
        join_broadcast_or_salted(
            probe_plays.select("probe_id", "next_artist", "plays"), pairs, ["probe_id"]
        )
        .join(known_transitions, ["name_id", "next_artist"], "left")
        .groupBy("probe_id", "name_id")
        .agg(F.expr("sum(IF(is_usual, plays, 0)) / sum(plays) AS context"))
    )
