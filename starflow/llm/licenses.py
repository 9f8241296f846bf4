"""Detect licence statements by Dice similarity to templates, using only DataFrame operations.

The templates are embedded in the query plan as a literal, so the scan is a single projection with no join or shuffle.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.frames import with_struct_fields
from starflow.llm.license_templates import standard_templates

# Patterns that split a text into paragraphs, lines and sentences, respectively.
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s")
# Line or sentence boundary. The match is zero-width, so segments can be rejoined without losing characters.
_SEGMENT_BOUNDARY = r"(?<=\n|[.!?]\s)"
_INITIAL_RUN_STATE = """named_struct(
    'word', '',
    'open', CAST(array() AS array<struct<first: int, bigrams: array<string>, known: array<string>, before: int>>),
    'found', CAST(array() AS array<struct<
        order: double, license: string, similarity: double, passage: struct<pieces: int, first: int, last: int>
    >>)
)"""
# Words too common to indicate a licence.
_STOP_WORDS = frozenset(
    "a all an and are as at be by for from in is it of on or that the this to with".split()
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate each row with the licences detected in its ``text``.

    The full text and each paragraph, line and sentence are normalised to sets of word bigrams, ignoring
    case, punctuation, comment markers and line wrapping. Each passage is compared with the ``templates``
    (licence, text) whose size allows a Dice coefficient of ``threshold``, and is assigned the licence of
    the most similar template that meets the threshold. Ties are broken by licence name.

    Runs of consecutive lines and sentences are matched the same way, even across paragraphs, provided their
    first and last segments each contribute a template bigram. Matching runs are selected greedily, best first,
    dropping any that overlap a selected run or lie within a single passage that matches at least as well.

    - ``findings``: each matching ``passage`` with its ``license`` and ``similarity``, longest and most similar first.
    - ``license``, ``similarity``: the values from the first finding, or null.
    - ``licenses``: all detected licences, sorted.

    Null or empty texts have no findings. Each row is scanned in full and independently, so ids and duplicates
    do not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies in (0, 1]")
    template_texts = standard_templates() if templates is None else templates
    bigram_sets = [
        (name, set(pairwise(_tokenize_template(text)))) for name, text in template_texts
    ]
    entries = [
        {"license": name, "bigrams": sorted(map(" ".join, pairs))}
        for name, pairs in bigram_sets
        if pairs
    ]
    templates_col = F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    # Two sets with a size ratio below this cannot reach the threshold.
    ratio = threshold / (2 - threshold) - 1e-9
    keywords = F.lit(
        _prefilter_keywords([pairs for _, pairs in bigram_sets], ratio)
    ).cast("array<string>")

    all_bigrams = sorted({bigram for entry in entries for bigram in entry["bigrams"]})
    max_bigrams = max((len(pairs) for _, pairs in bigram_sets), default=0) / ratio

    def has_keyword(text: Column) -> Column:
        return F.arrays_overlap(_tokenize(text), keywords)

    def match_passage(passage: Column) -> Column:
        return _evaluate_once(
            _evaluate_once(_tokenize(passage), _bigrams),
            lambda bigrams: _best_match(passage, bigrams, templates_col, ratio),
        )

    def match_runs(segments: Column) -> Column:
        return _best_non_overlapping_runs(
            segments,
            _matching_runs(
                segments, templates_col, all_bigrams, max_bigrams, ratio, threshold
            ),
        )

    def add_run_matches(matches: Column) -> Column:
        def is_new(run: Column) -> Column:
            return ~F.exists(
                matches,
                lambda match: (match.order <= run.order)
                & match.passage.contains(run.passage),
            )

        return F.array_union(
            matches,
            F.filter(
                _evaluate_once(F.split(text, _SEGMENT_BOUNDARY), match_runs), is_new
            ),
        )

    text = F.col("text")
    passages = F.filter(
        F.array_distinct(
            F.concat(
                F.array(text),
                *(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
            )
        ),
        has_keyword,
    )
    passage_matches = F.filter(
        F.transform(passages, match_passage),
        lambda match: match.similarity >= threshold,
    )
    return with_struct_fields(
        docs,
        _evaluate_once(
            F.when(
                has_keyword(text), _evaluate_once(passage_matches, add_run_matches)
            ).otherwise(F.array()),
            _summarize_matches,
        ),
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(
        F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"\W"), ""
    )


def _tokenize_template(text: str) -> list[str]:
    """Tokenize a Python string with the same normalisation as ``_tokenize``."""
    return re.findall(r"(?a)\w+", text.lower().replace("licence", "license"))


def _prefilter_keywords(
    templates: list[set[tuple[str, str]]], ratio: float
) -> list[str]:
    """Select keywords such that every matching passage contains one, so other text can skip bigram extraction.

    A match shares at least ``ratio`` of a template's bigrams. Keywords are added, rarest first,
    until the fraction of bigrams containing no keyword falls below that ratio.
    """
    keywords: set[str] = set()
    for pairs in sorted(filter(None, templates), key=len):
        for word in sorted(
            {word for pair in pairs for word in pair}, key=_rarity_sort_key
        ):
            if sum(keywords.isdisjoint(pair) for pair in pairs) < math.ceil(
                ratio * len(pairs)
            ):
                break
            keywords.add(word)
    return sorted(keywords)


def _rarity_sort_key(word: str) -> tuple:
    return word in _STOP_WORDS, -len(word), word


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(
            next_words, lambda next_word, idx: F.concat_ws(" ", words[idx], next_word)
        )
    )


def _best_match(
    passage: Column, bigrams: Column, templates: Column, ratio: float
) -> Column:
    """Return the best match among templates within the size bounds, with null licence and scores if there is none."""

    def is_within_bounds(template: Column) -> Column:
        return F.size(template.bigrams).between(
            F.size(bigrams) * ratio, F.size(bigrams) / ratio
        )

    def score_template(template: Column) -> Column:
        total_size = F.size(bigrams) + F.size(template.bigrams)
        overlap = F.size(F.array_intersect(bigrams, template.bigrams))
        return _evaluate_once(
            overlap,
            lambda shared: _struct(
                order=-2 * shared / total_size, license=template.license, shared=shared
            ),
        )

    def build_match(best: Column) -> Column:
        return _struct(
            order=best.order * best.shared,
            license=best.license,
            similarity=-best.order,
            passage=passage,
        )

    return _evaluate_once(
        F.array_min(F.transform(F.filter(templates, is_within_bounds), score_template)),
        build_match,
    )


def _matching_runs(
    segments: Column,
    templates: Column,
    all_bigrams: list[str],
    max_bigrams: float,
    ratio: float,
    threshold: float,
) -> Column:
    """Find runs of consecutive segments that match a template, storing each run's segment range in ``passage``.

    A single pass extends all open runs with each segment. A run is pruned once it exceeds ``max_bigrams``, the
    most any template allows, or has no more template bigrams (``known``) than the run that starts next. The
    number of open runs is therefore bounded by the templates, however long or repetitive the text is.
    """

    def extend_runs(
        runs: Column, idx: Column, bigrams: Column, boundary_bigram: Column
    ) -> Column:
        new_bigrams = F.array_append(bigrams, boundary_bigram)

        def build_runs(known: Column) -> Column:
            def extend_run(run: Column) -> Column:
                fields = {
                    "bigrams": F.array_union(run.bigrams, new_bigrams),
                    "known": F.array_union(run.known, known),
                }
                return _struct(first=run.first, **fields, before=F.size(run.known))

            new_run = _struct(
                first=idx,
                bigrams=bigrams,
                known=F.array_intersect(bigrams, known),
                before=F.lit(0),
            )
            return F.concat(F.transform(runs, extend_run), F.array(new_run))

        return _evaluate_once(
            F.filter(new_bigrams, lambda bigram: bigram.isin(all_bigrams)), build_runs
        )

    def prune_runs(runs: Column) -> Column:
        def may_match(run: Column, idx: Column) -> Column:
            next_known_count = F.coalesce(F.size(F.get(runs, idx + 1).known), F.lit(-1))
            return (F.size(run.bigrams) <= max_bigrams) & (
                F.size(run.known) > next_known_count
            )

        return F.filter(runs, may_match)

    def is_candidate(run: Column) -> Column:
        return (F.size(run.known) > run.before) & (
            F.size(run.known) >= F.size(run.bigrams) * ratio
        )

    def process_segment(state: Column, segment: Column) -> Column:
        def match_run(run: Column) -> Column:
            span = _struct(
                pieces=segment.place - run.first + 1,
                first=run.first,
                last=segment.place,
            )
            return _best_match(span, run.bigrams, templates, ratio)

        def build_next_state(runs: Column) -> Column:
            scored = F.transform(F.filter(runs, is_candidate), match_run)
            matches = _evaluate_once(
                F.filter(scored, lambda match: match.similarity >= threshold),
                lambda new: F.when(
                    F.size(new) > 0, F.concat(state.found, new)
                ).otherwise(state.found),
            )
            return _struct(
                word=F.element_at(segment.words, -1), open=runs, found=matches
            )

        boundary_bigram = F.concat_ws(" ", state.word, segment.words[0])
        extended = _evaluate_once(
            _bigrams(segment.words),
            lambda bigrams: extend_runs(
                state.open, segment.place, bigrams, boundary_bigram
            ),
        )
        return _evaluate_once(_evaluate_once(extended, prune_runs), build_next_state)

    tokenized = F.transform(
        segments, lambda segment, idx: _struct(place=idx, words=_tokenize(segment))
    )
    return F.aggregate(
        F.filter(tokenized, lambda segment: F.size(segment.words) > 0),
        F.expr(_INITIAL_RUN_STATE),
        process_segment,
    ).found


def _best_non_overlapping_runs(segments: Column, matches: Column) -> Column:
    """Greedily select non-overlapping matches, best first, and replace each ``passage`` range with its text."""

    def add_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other.passage.first <= match.passage.last) & (
                match.passage.first <= other.passage.last
            )

        return F.when(F.exists(selected, overlaps), selected).otherwise(
            F.concat(selected, F.array(match))
        )

    def resolve_passage_text(match: Column) -> Column:
        passage = F.array_join(
            F.slice(segments, match.passage.first + 1, match.passage.pieces), ""
        )
        return match.withField("passage", F.btrim(passage, F.lit(string.whitespace)))

    return F.transform(
        F.aggregate(
            F.sort_array(matches), F.expr(_INITIAL_RUN_STATE).found, add_if_disjoint
        ),
        resolve_passage_text,
    )


def _summarize_matches(matches: Column) -> Column:
    best = F.array_min(matches)
    return _struct(
        license=best.license,
        similarity=best.similarity,
        licenses=F.sort_array(F.array_distinct(matches.license)),
        findings=F.transform(
            F.sort_array(matches), lambda match: match.dropFields("order")
        ),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
