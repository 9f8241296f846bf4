"""Mine a lexicon from labelled texts to cover languages and slurs that the existing labelling functions miss."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import map_arrow_batches, rowwise_arrow_udf

_WORD = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 9)
_MAX_BUFFERED_TERMS = 200_000
# A toxic text's weight is multiplied by this factor for each lexicon term it contains.
EXPLAINED_WEIGHT = 0.5
# Minimum fraction of texts containing a term that must be toxic. Excludes terms that only signal a language or topic.
_MIN_PRECISION = 0.4
# Significance threshold. Many terms are tested, so those scoring below this may look toxic by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
# Penalty per character below the maximum stem length, since short stems match more out-of-sample words.
_SHORT_TERM_PENALTY = 0.5


def mine_lexicon(
    examples: DataFrame, seed_terms: Sequence[str], min_terms: int
) -> tuple[list[str], list[str]]:
    """Return selected toxic terms and additional candidates, excluding any that overlap ``seed_terms``.

    ``examples`` is a bounded sample with ``text`` and ``weight`` columns. The weight is 0 for clean texts
    and up to 1 for toxic ones. Spark counts all words and stems. Terms are then selected greedily, and each
    selection downweights the texts containing it. This excludes ordinary words from heavily duplicated
    toxic texts and favours a stem over its many inflections.

    The additional candidates are all remaining terms that are significant on their own, padded with the
    next best until there are ``min_terms`` in total. The number of terms is bounded only by the sample.
    """
    toxic_weight, num_clean = examples.agg(
        F.sum("weight"), F.count_if(F.col("weight") == 0)
    ).first()
    if not toxic_weight or not num_clean:
        return [], []
    counts = map_arrow_batches(
        examples, _count_terms, "term string, weight double, toxic long, clean long"
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("weight", "toxic", "clean"))
    )
    predictive = totals.filter(
        f"toxic > 1 AND toxic >= {_MIN_PRECISION} * (toxic + clean)"
    )
    ranked = predictive.selectExpr(
        "term", "clean", "weight * toxic / (toxic + clean) AS merit"
    ).toArrow()
    ranked = ranked.sort_by([("merit", "descending"), ("term", "ascending")])
    find_overlaps = _build_overlap_lookup(ranked["term"].to_pylist())
    is_new = np.ones(len(ranked), bool)
    for term in seed_terms:
        is_new[find_overlaps(term)] = False
    candidates = ranked.filter(is_new)
    terms = candidates["term"].to_pylist()
    if not terms:
        return [], []
    term_ids = {term: idx for idx, term in enumerate(terms)}

    def count_candidate_terms(text: str) -> list[tuple[int, int]]:
        return [
            (term_ids[term], count)
            for term, count in Counter(_extract_terms(text)).items()
            if term in term_ids
        ]

    term_counts = rowwise_arrow_udf(
        count_candidate_terms, "array<struct<term: int, uses: int>>"
    )("text")
    toxic_docs = (
        examples.filter("weight > 0")
        .select("weight", term_counts.alias("found"))
        .toArrow()
    )
    selected, is_significant = _select_covering_terms(
        terms, toxic_docs, candidates["clean"].to_numpy(), num_clean
    )
    remaining = sorted(set(range(len(terms))) - set(selected))
    additional = [
        idx
        for rank, idx in enumerate(remaining, len(selected))
        if is_significant[idx] or rank < min_terms
    ]
    return [terms[idx] for idx in selected], [terms[idx] for idx in additional]


def _extract_terms(text: str) -> list[str]:
    """Return the distinct words in a text and the prefix stems of each."""
    words = set(_WORD.findall(text.lower()))
    return [
        *words,
        *(
            f"{word[:length]}*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ),
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_weight = defaultdict(Counter)

    def flush(weight: float) -> pa.RecordBatch:
        counts = counts_by_weight.pop(weight)
        doc_freqs = np.fromiter(counts.values(), np.int64)
        columns = {
            "weight": doc_freqs * weight,
            "toxic": doc_freqs * (weight > 0),
            "clean": doc_freqs * (weight == 0),
        }
        return pa.record_batch(
            {"term": pa.array(counts.keys(), pa.string()), **columns}
        )

    for batch in batches:
        for text, weight in zip(batch["text"], batch["weight"].to_pylist()):
            counts_by_weight[weight].update(set(_extract_terms(text.as_py())))
            if len(counts_by_weight[weight]) > _MAX_BUFFERED_TERMS:
                yield flush(weight)
    yield from map(flush, list(counts_by_weight))


def _select_covering_terms(
    terms: list[str], toxic_docs: pa.Table, clean_freqs: np.ndarray, num_clean: int
) -> tuple[list[int], np.ndarray]:
    """Select terms greedily and return their indices, plus a mask of the terms significant before any selection."""
    term_counts = toxic_docs["found"].combine_chunks()
    doc_indices = term_counts.value_parent_indices().to_numpy()
    term_ids, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    weights = toxic_docs["weight"].to_numpy().copy()
    selected = []
    is_eligible = np.ones(len(terms), bool)
    # A stem gets up to twice the weight when it matches several distinct words in a text.
    tf_weights = np.sqrt(np.minimum(counts, 4))
    penalties = _SHORT_TERM_PENALTY * np.array(
        [max(_STEM_LENGTHS.stop - len(term), 0) for term in terms]
    )
    find_overlaps = _build_overlap_lookup(terms)

    def score_eligible_terms() -> np.ndarray:
        toxic_freqs = np.bincount(
            term_ids, weights[doc_indices] * tf_weights, len(terms)
        )
        return np.where(
            is_eligible,
            _log_likelihood_ratio(toxic_freqs, clean_freqs, weights.sum(), num_clean)
            - penalties,
            0,
        )

    scores = score_eligible_terms()
    is_significant = scores >= _MIN_LOG_LIKELIHOOD_RATIO
    while scores[best := int(scores.argmax())] >= _MIN_LOG_LIKELIHOOD_RATIO:
        selected.append(best)
        weights[doc_indices[term_ids == best]] *= EXPLAINED_WEIGHT
        is_eligible[find_overlaps(terms[best])] = False
        scores = score_eligible_terms()
    return selected, is_significant


def _log_likelihood_ratio(
    toxic_freqs: np.ndarray,
    clean_freqs: np.ndarray,
    toxic_weight: float,
    num_clean: int,
) -> np.ndarray:
    """Compute the log-likelihood ratio of each term's toxicity rate against the base rate over all texts."""
    base_rate = toxic_weight / (toxic_weight + num_clean)
    rates = np.clip(
        toxic_freqs / np.maximum(toxic_freqs + clean_freqs, 1e-12), base_rate, 1 - 1e-12
    )
    return toxic_freqs * (np.log(rates) - math.log(base_rate)) + clean_freqs * (
        np.log1p(-rates) - math.log1p(-base_rate)
    )


def _build_overlap_lookup(terms: list[str]) -> Callable[[str], list[int]]:
    """Build a function that returns the indices of the ``terms`` that share a matching word with a given term."""
    term_ids = {term: idx for idx, term in enumerate(terms)}
    sorted_terms = sorted(terms)

    def find_overlaps(term: str) -> list[int]:
        prefix = term.removesuffix("*")
        stems = (f"{prefix[:length]}*" for length in _STEM_LENGTHS)
        extensions = sorted_terms[
            bisect_left(sorted_terms, prefix) : bisect_left(
                sorted_terms, f"{prefix}\U0010ffff"
            )
        ]
        return [
            term_ids[other]
            for other in (*stems, *extensions)
            if other in term_ids and _terms_overlap(term, other)
        ]

    return find_overlaps


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether any word matches both terms."""
    return left == right or _stem_covers(left, right) or _stem_covers(right, left)


def _stem_covers(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1]) and term != stem[:-1]
