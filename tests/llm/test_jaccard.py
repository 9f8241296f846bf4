from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm.jaccard import (
    choose_prefix_length,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import row_multiset


def brute_force(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> Counter:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left, right in itertools.combinations(texts, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            degrees.update([left, right])
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return Counter(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    )


def make_near_duplicates(seed: int, count: int, num_words: int) -> list[str]:
    """Generate chains and clusters of near-duplicates by replacing, inserting or deleting a word in earlier texts."""
    rng = random.Random(seed)
    variants = [words(seed, num_words)]
    for i in range(count):
        variant, position = list(rng.choice(variants)), rng.randrange(num_words // 2)
        variant[position : position + rng.randint(0, 1)] = words(
            (seed, i), rng.randint(0, 1)
        )
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("width", "threshold", "block_classes"),
    [(4, "0.85", 1024), (5, "0.8", 7), (1, "0.5", 3)],
)
def test_join_matches_brute_force_across_block_sizes(
    spark, large_data_plans, width, threshold, block_classes
):
    rng = random.Random(width)
    footer = random_text("footer", 25)
    texts = [
        *make_near_duplicates(1, 90, 70),
        *make_near_duplicates(2, 20, 12),
        *make_near_duplicates(3, 10, 400),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [f"{random_text(i, i % 12)} {footer}" for i in range(60)] + [
        footer.upper(),
        "ÉCOLE",
        "école",
    ]
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 8))) for _ in range(40)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    joined_df = jaccard_join(
        documents(spark, texts_by_id.items()).repartition(2),
        width,
        float(threshold),
        block_classes,
    )
    assert row_multiset(joined_df.drop("n_rows")) == brute_force(
        texts_by_id, width, Fraction(threshold)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = words("edge", 24)
    long_text = random_text("long", 60_000)
    texts = [" ".join(tokens[:count]) for count in (20, 23)] + [
        " ".join(tokens[::-1][:count]) for count in (20, 24)
    ]
    texts += [
        long_text,
        f"{long_text} {random_text('short tail', 9000)}",
        f"{long_text} {random_text('long tail', 11_000)}",
    ]
    joined_df = jaccard_join(documents(spark, enumerate(texts)), 4, 0.85).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in joined_df.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_links_templated_pages_without_pairwise_comparison(spark):
    # 30,000 distinct texts that all match each other, giving about 450 million pairs.
    text = F.concat_ws(
        " ",
        F.lit(random_text("head", 20)),
        F.col("id") % 3,
        F.lit(random_text("tail", 60)),
        "id",
    )
    joined_df = jaccard_join(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert joined_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 29_999, 30_000)
    ]


def test_prefix_extends_to_include_rare_shingles():
    threshold = Fraction(4, 5)
    assert choose_prefix_length(np.array([2] * 21 + [10**6] * 79), 100, threshold) == 21
    assert choose_prefix_length(np.array([2] * 24 + [10**6] * 76), 100, threshold) == 24
    assert choose_prefix_length(np.array([2] * 79), 100, threshold) == 0


def test_deduplication_keeps_one_row_per_component_and_all_incomparable_rows(spark):
    text = random_text("text", 100)
    other = random_text("other", 100)
    expected = [
        (1, text),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
        (8, text),
        (8, other),
        (9, other),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
