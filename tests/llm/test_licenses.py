from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from starflow.llm.license_templates import RIGHTS_RESERVED, standard_templates
from starflow.llm.licenses import find_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_physical_plan


def scan(spark, texts, **options) -> list:
    return (
        find_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def brute_force(text: str, templates: list[tuple[str, str]], threshold: float) -> set:
    def get_bigrams(passage: str) -> set:
        return set(pairwise(re.findall(r"\w+", passage.lower())))

    def match_template(passage: str) -> tuple:
        bigrams = get_bigrams(passage)
        neg_dice, name, overlap = min(
            (-2 * len(bigrams & t) / (len(bigrams) + len(t)), name, len(bigrams & t))
            for name, t in template_bigrams
        )
        return neg_dice * overlap, name, -neg_dice

    def get_known_bigrams(start: int, end: int) -> set:
        return get_bigrams("".join(segments[start:end])) & set().union(
            *(bigrams for _, bigrams in template_bigrams)
        )

    template_bigrams = [(name, get_bigrams(template)) for name, template in templates]
    passages = {
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *re.split(r"(?<=\.)\s", text),
    }
    passage_matches = [
        (*match_template(passage), passage)
        for passage in passages
        if match_template(passage)[2] >= threshold
    ]
    segments = re.split(r"(?<=\n)|(?<=\.\s)", text)
    candidate_spans = [
        (*match_template("".join(segments[start:end])), end - start, start, end)
        for start, end in combinations(range(len(segments) + 1), 2)
        if get_known_bigrams(start + 1, end)
        != get_known_bigrams(start, end)
        != get_known_bigrams(start, end - 1)
    ]
    findings = {match[1:] for match in passage_matches}
    covered_indices = set()
    for sort_key, name, dice, _, start, end in sorted(candidate_spans):
        if dice >= threshold and covered_indices.isdisjoint(range(start, end)):
            covered_indices.update(range(start, end))
            passage = "".join(segments[start:end]).strip()
            if not any(
                match[0] <= sort_key and passage in match[3]
                for match in passage_matches
            ):
                findings.add((name, dice, passage))
    return findings


def laid_out(licence: str, between: str = "\n\n") -> str:
    """Return the full license text, line-wrapped, with clauses separated by ``between``."""
    text = next(text for name, text in standard_templates() if name == licence)
    return between.join(
        map(textwrap.fill, re.split(r"\s(?=\d\. |THIS SOFTWARE IS)", text))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [(f"L{i}", random_text(i // 2, rng.randint(2, 14))) for i in range(16)]

    def make_passage() -> str:
        sampled_words = [
            word for word in rng.choice(templates)[1].split() if rng.random() > 0.1
        ]
        return " ".join(
            [*sampled_words, *["x"] * rng.randint(0, 1)] or ["x"]
        ) + rng.choice([". ", "\n", "\n\n", " "])

    texts = [
        "".join(make_passage() for _ in range(rng.randint(1, 4))) for _ in range(200)
    ]
    actual = [
        set(map(tuple, row.findings))
        for row in scan(spark, texts, templates=templates, threshold=threshold)
    ]
    assert actual == [
        brute_force(text, templates, threshold) for text in texts
    ] and any(actual)


def test_detects_every_template_in_wrapped_header_comment(spark):
    names, texts = zip(*standard_templates())
    files = [
        textwrap.indent(textwrap.fill(text.upper(), 70), " * ")
        + f"\n\n{random_text(text, 80)}"
        for text in texts
    ]
    assert [(row.license, row.similarity) for row in scan(spark, files)] == [
        (name, 1.0) for name in names
    ]


@pytest.mark.parametrize("between", ["\n\n", "\n"])
def test_detects_multi_clause_license_in_long_document(spark, between):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    texts = [
        between.join(
            [random_text(1, 300), laid_out(name, between), random_text(2, 300)]
        )
        for name in names
    ]
    actual = [list(map(tuple, row.findings)) for row in scan(spark, texts)]
    assert actual == [[(name, 1.0, laid_out(name, between))] for name in names]


def test_detects_bundled_licenses_and_clauses_separated_by_repeated_lines(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT"]
    bundle = "\n\n".join(map(laid_out, names * 2))
    padded = f"{random_text(1, 300)}\n\n" + laid_out(
        "BSD-3-Clause", "\n\nblank" * 1000 + "\n\n"
    )
    rows = scan(spark, [bundle, padded])
    assert [row.licenses for row in rows] == [names, ["BSD-3-Clause"]]
    assert {finding.passage for finding in rows[0].findings} >= set(
        map(laid_out, names)
    )


def test_detects_notices_at_any_position_and_ignores_mentions(spark):
    texts = [
        f"{random_text('long', 100_000)}\nThis work is licensed under the GNU General Public Licence, version 3.",
        "Copyright 2020 Somebody. All rights reserved. Now released under the MIT License.",
        "We discussed whether the MIT License or the Apache License suits us, and all rights that are reserved.",
        "Licensed under the Imaginary License.",
    ]
    rows = scan(spark, texts)
    assert [row.licenses for row in rows] == [
        ["GPL-3.0"],
        [RIGHTS_RESERVED, "MIT"],
        [],
        [],
    ]
    assert (rows[1].license, rows[1].similarity) == ("MIT", pytest.approx(8 / 9))


def test_edge_cases_have_no_findings_and_plan_has_no_shuffle(spark):
    result_df = find_licenses(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    assert (
        result_df.select("license", "similarity", "licenses", "findings").collect()
        == [(None, None, [], [])] * 14
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved."], templates=[])[0].findings == []
