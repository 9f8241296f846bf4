from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starflow.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, make_df


def make_items_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", list(rows))
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(
    text: str | None, items: list[tuple], window: int, width: int, containment: float
) -> tuple:
    words = tokens(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokens(item_text)) for item_id, item_text in items):
        for item_window in (
            item[start : start + window]
            for start in range(max(len(item) - window + 1, 1))
            if item
        ):
            ngram_size = min(width, len(item_window))
            offsets = range(len(item_window) - ngram_size + 1)
            for start in range(len(words) - len(item_window) + 1):
                matches = sum(
                    words[start + i : start + i + ngram_size]
                    == item_window[i : i + ngram_size]
                    for i in offsets
                )
                if matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(item_window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("window", "width", "containment", "broadcast"),
    [(10, 5, 1.0, 10**6), (7, 2, 0.5, 0)],
)
def test_overlap_matches_brute_force(
    spark, large_data_plans, window, width, containment, broadcast
):
    rng = random.Random(window)

    def make_text(max_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(rng.randint(6, max_words))
        )

    items = [
        *enumerate(make_text(14) for _ in range(8)),
        (10, "One!"),
        (11, "école naïve"),
        (12, None),
        (13, "--"),
    ]
    items += [(None, "x1 y2"), (14, items[0][1]), items[1]]
    texts = [
        *(make_text(80) for _ in range(50)),
        *EDGE_CASE_TEXTS,
        "ÉCOLE naïve",
        "(école/Naïve)",
        "X1-Y2",
        "x1",
        "none",
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, enumerate(texts)),
        make_items_df(spark, items),
        window,
        width,
        containment,
        broadcast,
    )
    actual = (
        overlap_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated")
        .collect()
    )
    assert actual == [
        brute_force(text, items, window, width, containment) for text in texts
    ]


def test_detects_overlap_at_end_of_long_text_and_ignores_nine_word_matches(spark):
    item = random_text("item", 30).split()
    texts = [
        f"{random_text('long', 100_000)} {' '.join(item[5:17])}",
        " ".join([*item[:9], "x", *item[10:19]]),
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, enumerate(texts)), make_items_df(spark, [(7, " ".join(item))])
    )
    assert overlap_df.orderBy("doc_id").select("spans", "item_ids").collect() == [
        ([(100_000, 100_012)], [7]),
        ([], []),
    ]


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (None, None), (2, "")]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, "the answer"),
            (None, "The answer."),
            (3, "the answer"),
            (3, "the answer"),
        ],
    )
    result_df = drop_contaminated(docs_df, make_items_df(spark, [(1, "the answer")]))
    assert result_df.dtypes == docs_df.dtypes and row_multiset(
        result_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_overlap(
            documents(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    overlap_df = find_benchmark_overlap(
        documents(spark, [(1, "a b")] * 2), make_items_df(spark, [])
    )
    assert row_multiset(overlap_df, "n_words", "contaminated") == Counter([(2, False)])
