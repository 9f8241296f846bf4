"""Benchmark decontamination using a prefix-filtered set similarity join in native DataFrame operations.

Each window of a benchmark item is a set of (shingle, offset) pairs. If a document span of the same
length contains enough of that set, it must contain one of the window's rarest shingles. Candidates
are generated by joining on these prefix shingles only, so a phrase found in, say, a third of the
corpus generates none. Document text is read once and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.frames import anti_join_docs, merge_intervals, workspace
from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.scratch import materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Maximum number of shingle hashes (8 bytes each) to broadcast.
BROADCAST_SHINGLES = 4_000_000


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_shingles: int = BROADCAST_SHINGLES,
) -> DataFrame:
    """Return one row per document describing its word overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each item is
    split into sliding windows of ``window`` words; a shorter item forms a single window. A window
    matches where a document has at least the ``containment`` fraction of its shingles at the same
    relative offsets: 1 requires an exact match, and lower values allow word substitutions.

    Output columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by matches), merged
    ``spans`` (zero-based word offsets, end-exclusive), sorted ``item_ids`` and ``contaminated``.

    Null text is treated as empty in both inputs. Items with a null ID still match but are omitted from
    ``item_ids``. Rows are deduplicated on ID and text, with a null ID treated as a regular value. Text is
    never truncated. An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    if window < 1 or shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles have at least one word, and containment lies in (0, 1]"
        )
    with workspace(docs.sparkSession) as checkpoint:
        windows = checkpoint(_item_windows(benchmark, window))
        shingles = checkpoint(
            _window_shingles(
                windows.select("window").distinct(), shingle_words, containment
            )
        )
        scanned = checkpoint(_scan(docs, shingles, broadcast_shingles))
        hits = scanned.filter("shingle IS NOT NULL")

        prefixes = checkpoint(_prefix_shingles(shingles, hits))
        matches = checkpoint(
            _verify_candidates(
                _find_candidates(hits, prefixes), hits, shingle_words, containment
            )
        )
        return materialize(_summarize_overlap(scanned, matches, windows))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_overlap``. Other rows, including duplicates, are unchanged."""
    overlap = find_benchmark_overlap(docs, benchmark, **options)
    contaminated = materialize(
        overlap.filter("contaminated").select("doc_id", "text_hash")
    )
    return anti_join_docs(docs, contaminated, text_hash=F.xxhash64("text"))


def _tokenize(text: str) -> Column:
    # translate() does one lookup per character and is several times faster than an equivalent regex character class.
    cleaned = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(F.coalesce(cleaned, F.lit("")), " "), "")


def _ngram_at(words: Column | str, start_col: str, length: Column) -> Column:
    return F.concat_ws(" ", F.slice(words, F.col(start_col) + 1, length))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    )
    window_text = _ngram_at("words", "start", F.lit(window))
    return (
        items.withColumn("start", starts)
        .select("item_id", window_text.alias("window"))
        .distinct()
    )


def _window_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode each ``window`` into shingles, with its shingle count (``size``) and match threshold (``needed``)."""
    words = F.split("window", " ")
    width = F.least(F.col("length"), F.lit(shingle_words))
    return (
        windows.withColumn("length", F.size(words))
        .withColumns({"width": width, "size": F.col("length") - width + 1})
        .withColumn(
            "needed", F.greatest(F.ceil(F.col("size") * containment - 1e-9), F.lit(1))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn("shingle", _ngram_at(words, "offset", F.col("width")))
    )


def _scan(
    docs: DataFrame, benchmark_shingles: DataFrame, broadcast_shingles: int
) -> DataFrame:
    """Find the positions of benchmark shingles in the corpus, keeping at least one row per document."""
    benchmark_hashes = benchmark_shingles.select(
        F.xxhash64("shingle").alias("wanted"), "width"
    ).distinct()
    counts_by_width = dict(benchmark_hashes.groupBy("width").count().collect())
    if sum(counts_by_width.values()) <= broadcast_shingles:
        benchmark_hashes = F.broadcast(benchmark_hashes)

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    positions = (
        docs.select(doc_key.alias("doc"), _tokenize("text").alias("words"))
        .select("doc", "words", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("width", F.explode(F.lit(sorted(counts_by_width) or [1])))
    )
    in_bounds = F.col("place") + F.col("width") <= F.size("words")
    shingle = F.when(in_bounds, _ngram_at("words", "place", F.col("width")))
    doc_shingles = positions.filter(
        in_bounds | (F.coalesce("place", F.lit(0)) == 0)
    ).select("doc", F.size("words").alias("n_words"), "place", shingle.alias("shingle"))
    return (
        doc_shingles.join(
            benchmark_hashes.drop("width"),
            F.xxhash64("shingle") == F.col("wanted"),
            "left",
        )
        .filter("wanted IS NOT NULL OR coalesce(place, 0) = 0")
        .selectExpr(
            "doc", "n_words", "place", "IF(wanted IS NULL, NULL, shingle) AS shingle"
        )
    )


def _prefix_shingles(benchmark_shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where a match may miss up to k."""
    frequency_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        benchmark_shingles.join(hits.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank <= size - needed + 1 AND count > 0")
        .select("shingle", "window", "length", "offset")
    )


def _find_candidates(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return candidate start positions from prefix hits where the whole window fits within the document."""
    return (
        join_broadcast_or_salted(hits, prefixes, ["shingle"])
        .filter(
            "n_words >= length AND place >= offset AND place - offset + length <= n_words"
        )
        .selectExpr("doc", "place - offset AS start", "window")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Keep candidates whose document span meets the containment threshold, comparing exact shingle text."""
    expected = _window_shingles(candidates, shingle_words, containment).withColumn(
        "place", F.expr("start + offset")
    )
    return (
        expected.join(hits, ["doc", "place", "shingle"], "left_semi")
        .groupBy("doc", "start", "window", "length", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr("doc", "start", "start + length AS end", "window")
    )


def _summarize_overlap(
    scanned: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    item_matches = join_broadcast_or_salted(matches, windows, ["window"])
    items_by_doc = item_matches.groupBy("doc").agg(
        F.collect_set("item_id").alias("items")
    )
    spans = F.coalesce("spans", F.array())
    return (
        scanned.groupBy("doc")
        .agg(F.max("n_words").cast("long").alias("n_words"))
        .join(merge_intervals(matches, ["doc"]), "doc", "left")
        .join(items_by_doc, "doc", "left")
        .select(
            "doc.*",
            "n_words",
            F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ).alias("n_hit"),
            spans.alias("spans"),
            F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
            F.isnotnull("spans").alias("contaminated"),
        )
    )
