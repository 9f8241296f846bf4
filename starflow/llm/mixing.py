"""Temperature mixing of sources, in DataFrame operations alone.

A source's weight is its share of the tokens raised to an exponent between 0 and 1, normalised. The
exponent 1 keeps the corpus as it is, and 0 gives every source the same weight. The weights become
token quotas, which are filled from a new permutation of each source's blocks of documents in every epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.frames import join_lookup, workspace
from starflow.operators.joins import join_null_safe
from starflow.operators.ordering import running_total
from starflow.storage.scratch import materialize

# One job evaluates all midpoints of this many halvings, and this many jobs run.
_HALVINGS, _JOBS = 6, 4
# The sources whose number of blocks is written into the plan.
_LISTED_SOURCES = 256
# Even a small source has this many blocks, so that it is spread over the whole mix.
_MIN_BLOCKS = 16


@dataclass(frozen=True)
class MixTarget:
    """How far to even out the sources.

    Attributes:
        entropy: The entropy that the weights should reach, as a share of that of equal weights.
        max_repeats: How many times any source may be used. It goes before the entropy.
        budget: Tokens in the mix; by default as many as the corpus has.
    """

    entropy: float = 0.98
    max_repeats: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_repeats <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "entropy lies in [0, 1], max_repeats is positive and the budget is not negative"
            )


def count_words(text: Column | str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def source_weights(sizes: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Add the ``exponent``, ``weight`` and token ``quota`` to one row per source with its positive ``tokens``."""
    sources, total = sizes.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()
    budget = total if target.budget is None else target.budget
    if sources and budget > target.max_repeats * total:
        raise ValueError(
            f"{total} tokens cannot fill a budget of {budget} in {target.max_repeats} repeats"
        )
    exponent, norm = (
        _bisect_exponent(sizes, sources, budget, target) if sources else (1.0, 1.0)
    )
    weight = F.pow("tokens", F.lit(exponent)) / norm
    quota = F.round(weight * budget).cast("long")
    return sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sizes: DataFrame, sources: int, budget: int, target: MixTarget
) -> tuple[float, float]:
    """The smallest exponent that passes neither limit, or else 1, and the sum of the powers it gives.

    Entropy and repetition both fall as the exponent rises. Only sums reach the calling process, so
    there may be any number of sources.
    """
    power = F.pow("tokens", "exponent")
    norm = F.sum(power)
    entropy = F.log(norm) - F.sum(power * F.log(power)) / norm
    repeats = F.max(power / F.col("tokens")) * budget / norm
    too_flat = (entropy > target.entropy * math.log(sources) + 1e-12) | (
        repeats > target.max_repeats
    )

    high, width = 1.0, 1.0
    for _ in range(_JOBS):
        width /= 2**_HALVINGS
        trials = [
            exponent
            for step in range(2**_HALVINGS + 1)
            if (exponent := high - step * width) >= 0
        ]
        tried = sizes.withColumn("exponent", F.explode(F.lit(trials))).groupBy(
            "exponent"
        )
        outcomes = tried.agg(norm.alias("norm"), too_flat.alias("too_flat")).collect()
        high, total = min(
            (row.exponent, row.norm)
            for row in outcomes
            if row.exponent == high or not row.too_flat
        )
    return high, total


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that each ``source`` supplies its quota of tokens, which here are words.

    Every draw is a row with the document's columns and

    - ``epoch``: 0 for its first use. No document is used again before all of its source have been.
    - ``position``: where its block lies in the mix, from 0 to 1. In this order the sources are interleaved.
    - ``weight``: the share of the mix that its source is to have.

    Documents stay whole and no quota is exceeded, so a source falls short by less than a document.
    A hash deals each source into blocks of up to about ``block_tokens``. Only blocks are sorted, by
    ranges, so a source of any size is spread over all tasks.

    A null source is a source of its own, and a null id is an id like any other. Texts without words
    are never drawn. Rows that agree in source, id and text each count, and are drawn together. Sources
    of equal size get equal weights. No rows give none. The same rows and seed give the same mix.
    """
    lot = F.xxhash64(F.lit(seed), "doc_id", "text")
    with workspace(docs.sparkSession) as keep:
        lots = keep(
            docs.select("source", lot.alias("lot"), count_words().alias("tokens"))
        ).filter("tokens > 0")
        sizes = keep(lots.groupBy("source").agg(F.sum("tokens").alias("tokens")))
        block_count = _block_count(sizes, block_tokens)
        lots = lots.withColumn("block", F.pmod("lot", block_count))
        blocks = keep(
            lots.groupBy("source", "block").agg(F.sum("tokens").alias("size"))
        )
        plan = materialize(
            _find_block_cutoffs(
                keep(_permute_blocks(blocks, source_weights(sizes, target), seed)), lots
            )
        )

    drawn, match = join_lookup(
        docs,
        plan,
        {"source": F.col("source"), "block": F.pmod(lot, block_count)},
        "inner",
    )
    drawn = drawn.filter(
        F.col("text").rlike(r"\S")
        & (F.col(match)["whole"] | (lot <= F.col(match)["last_lot"]))
    )
    return drawn.withColumns(
        {name: F.col(match)[name] for name in ("epoch", "position", "weight")}
    ).drop(match)


def _block_count(sizes: DataFrame, block_tokens: int) -> Column:
    """Into how many blocks a row's source is dealt. Sources beyond the largest get as many as the last of those."""
    counts = sizes.select(
        F.xxhash64("source").alias("key"),
        F.ceil(F.col("tokens") / block_tokens).alias("count"),
    )
    largest = counts.orderBy(F.desc("count"), "key").take(_LISTED_SOURCES) or [(0, 1)]
    by_key = F.expr(
        "map("
        + ", ".join(f"{key}L, {count}L" for key, count in dict(largest).items())
        + ")"
    )
    return F.greatest(
        F.coalesce(by_key[F.xxhash64("source")], F.lit(largest[-1][1])),
        F.lit(_MIN_BLOCKS),
    )


def _permute_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Line up each source's blocks, epoch after epoch, for as long as its quota has ``room``."""
    epochs = F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) div tokens)")))
    turns = (
        join_null_safe(blocks, weights.filter("quota > 0"), ["source"], "inner")
        .withColumn("epoch", epochs)
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    return (
        running_total(turns, ["source"], ["epoch", "turn", "block"], "size", "spent")
        .withColumn("room", F.expr("quota - (spent - size)"))
        .filter("room > 0")
        .withColumn(
            "position", F.expr("(spent - size + least(size, room) / 2) / quota")
        )
        .selectExpr(
            "source",
            "block",
            "epoch",
            "position",
            "weight",
            "room",
            "room >= size AS whole",
        )
    )


def _find_block_cutoffs(turns: DataFrame, lots: DataFrame) -> DataFrame:
    """For the one block of each source that does not fit whole, find the last document that does."""
    cut = turns.filter("NOT whole")
    so_far = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("lot"))
    fitting = join_null_safe(lots, cut, ["source", "block"], "inner").withColumn(
        "fits", so_far <= F.col("room")
    )
    last = (
        fitting.filter("fits").groupBy(*cut.columns).agg(F.max("lot").alias("last_lot"))
    )
    return (
        turns.filter("whole").unionByName(last, allowMissingColumns=True).drop("room")
    )
