from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from starflow.llm.fingerprints import repeated_hashes, rolling_hashes, word_hashes
from starflow.llm.substrings import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import row_multiset


def brute_force(rows: list[tuple[int, str | None]], window: int) -> Counter:
    first_doc_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = re.findall(r"[^ \t-\r]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected[doc_id, len(words), len(removed_positions), " ".join(kept_words)] += 1
    return expected


def test_rolling_hash_depends_on_words_and_order_but_not_offset():
    hashes = rolling_hashes(word_hashes(b"a b c x a\tb\n c b a"), 3).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == len(hashes) - 1
    assert len(rolling_hashes(word_hashes(b"a b"), 3)) == 0


@pytest.mark.parametrize("window", [1, 7, 50])
def test_passage_deduplication_matches_brute_force(spark, large_data_plans, window):
    rng = random.Random(window)
    passage = random_text("shared", 60)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(60)]
    texts += [
        f"{random_text(i, i % 9)} {passage}\n{random_text(-i, 3)}" for i in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage.upper(),
        "la " * 300,
        "la " * 70,
        f"{random_text('long', 150_000)} {passage}",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[:5]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows).repartition(3), window
    )
    assert row_multiset(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force(rows, window)


def test_adjacent_windows_merge_and_null_ids_are_ignored(spark):
    rows = [
        (None, "p q r a b c"),
        (1, "a b c - d e f - g h i"),
        (2, "p q r a b c d e f x g h i"),
        (2, "1 2 3 4 5"),
    ]
    result_by_text = {
        row.text: row
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert [result_by_text[text].kept_text for _, text in rows] == [
        rows[0][1],
        rows[1][1],
        "p q r x",
        "1 2 3",
    ]
    assert result_by_text[rows[2][1]].removed == [(3, 9), (10, 13)]
    assert (
        result_by_text[rows[2][1]]["a.b"]
        == result_by_text[rows[2][1]]["_match"]
        == {"extra": 1}
    )


def test_hot_hash_is_fully_counted_without_partition_skew(spark, large_data_plans):
    def constant_hash(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array([7], np.uint64), np.array([7], np.uint64), np.zeros(1, np.int32)

    docs = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "'x' AS text")
    rows = (
        repeated_hashes(docs, constant_hash)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.doc_id for row in rows if row.later) == list(range(1, 4000))
    assert {row.occurrences for row in rows} == {4000, None}
    assert max(Counter(row.task for row in rows).values()) < 2500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
