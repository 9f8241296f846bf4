from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from starflow.llm.mixing import MixTarget, mix_sources, source_weights
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, row_multiset, make_df, settings

SOURCE_TOKEN_COUNTS = {"web": 90_000, "books": 9_000, "code": 480, None: 520}


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def weights_for(spark, target: MixTarget) -> list:
    return source_weights(
        make_df(
            spark, "source string, tokens bigint", list(SOURCE_TOKEN_COUNTS.items())
        ),
        target,
    ).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = weights_for(spark, MixTarget(entropy=0.8, max_repeats=1000))
    assert -sum(row.weight * math.log(row.weight) for row in rows) == pytest.approx(
        0.8 * math.log(4), abs=1e-5
    )
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )


def test_max_repeats_takes_precedence_over_target_entropy(spark):
    rows = weights_for(spark, MixTarget(entropy=1, max_repeats=3))
    assert max(row.quota / row.tokens for row in rows) == 3
    with pytest.raises(ValueError, match="cannot fill"):
        weights_for(spark, MixTarget(max_repeats=3, budget=300_001))


def test_preserves_source_proportions_when_target_entropy_is_already_met(spark):
    assert {
        row.source: row.quota for row in weights_for(spark, MixTarget(entropy=0.1))
    } == SOURCE_TOKEN_COUNTS


def test_fills_quotas_by_epoch_and_interleaves_sources_regardless_of_partitioning(
    spark,
):
    sources = [
        source
        for source, num_tokens in SOURCE_TOKEN_COUNTS.items()
        for _ in range(num_tokens // 20)
    ]
    docs_df = make_corpus_df(
        spark,
        [
            (n, random_text(n, 10 + n % 2 * 20), source)
            for n, source in enumerate(sources)
        ],
    )
    target = MixTarget(entropy=0.8, max_repeats=3.5, budget=50_000)
    mixed_df = mix_sources(docs_df, target, block_tokens=1000)
    sampled_rows = mixed_df.collect()

    total_tokens = Counter()
    first_half_tokens = Counter()
    epochs_by_doc = defaultdict(list)
    for row in sampled_rows:
        total_tokens[row.source] += len(row.text.split())
        first_half_tokens[row.source] += len(row.text.split()) * (row.position < 0.5)
        epochs_by_doc[row.doc_id].append(row.epoch)
    for row in weights_for(spark, target):
        assert row.quota - 30 < total_tokens[row.source] <= row.quota
        assert first_half_tokens[row.source] == pytest.approx(row.quota / 2, rel=0.1)
        repeat_counts = {
            len(epochs_by_doc[doc_id])
            for doc_id, source in enumerate(sources)
            if source == row.source
        }
        assert repeat_counts == {row.quota // row.tokens, row.quota // row.tokens + 1}
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )

    with settings(spark, LARGE_DATA_CONF):
        rerun_df = mix_sources(docs_df.repartition(5), target, block_tokens=1000)
        assert row_multiset(rerun_df, "doc_id", "epoch", "position") == row_multiset(
            mixed_df, "doc_id", "epoch", "position"
        )


def test_single_source_uses_one_epoch_keeps_duplicates_and_drops_blank_texts(spark):
    expected = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, random_text("long", 100_000), None),
    ]
    mixed_df = mix_sources(
        make_corpus_df(
            spark, [*expected, (3, None, None), (4, " \n", None), (5, "", "hollow")]
        )
    )
    assert row_multiset(mixed_df, "doc_id", "text", "source") == Counter(expected)
    assert row_multiset(mixed_df, "epoch", "weight") == {(0, 1.0): 4}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_corpus_df(spark, [])).collect() == []
