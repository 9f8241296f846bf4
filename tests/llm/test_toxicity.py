"""Toxicity model tests. The abusive language in these texts is synthetic and targets no one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starflow.llm.label_model import fit_label_model
from starflow.llm.toxicity import fit_toxicity_model
from starflow.llm.voters import LEARNED_LEXICON, LEXICONS, PATTERNS, Voters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, make_df

VOCABULARY = words("vocabulary", 500, "bgklmnpqaeo")
SLURS = [f"zyx{suffix}" for suffix in words("endings", 30)]


def make_sample_text(seed: int, length: int = 80) -> str:
    """Generate text, adding English insults if ``seed % 10`` is 0 and out-of-lexicon slurs if it is 1."""
    rng = random.Random(seed)
    toxic_terms = {0: ["idiot", "scum", "worthless"], 1: SLURS}.get(seed % 10)
    tokens = rng.choices(VOCABULARY, k=length) + (
        rng.choices(toxic_terms, k=3) if toxic_terms else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(900)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (doc_id, "Take out the trash. " + make_sample_text(5, doc_id % 90))
        for doc_id in range(900, 940)
    ]
    labels = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(300)] + [
        (doc_id, 0) for doc_id in range(900, 920)
    ]
    labels += [(None, 1), (2, None), (0, 0)]
    return fit_toxicity_model(
        documents(spark, rows + rows[:9]), make_labels_df(spark, labels)
    )


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.5, 0.7, 0.5], [0.02, 0.05, 0.01, 0.03, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert label_model.prevalence == pytest.approx(0.2, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        [y_true[column].mean() for column in votes.T], abs=0.02
    )
    assert (
        label_model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
        and label_model.correlations[4, 5] > 0.9
    )
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes.sum(axis=1) >= 3) == y_true) + 0.01
    )


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        (
            "You are such a fool. Shut up!",
            {"personal_attack", "silencing", "given_repeated", "given_dense"},
        ),
        ("I'll hurt you", {"threat", "given_dense"}),
        ("IDIOT***" + " filler" * 500, {"insults"}),
        ("f**king", {"masked_profanity", "given_dense"}),
        ("An idiom about Scunthorpe, dumbbells and closers: 2*3", set()),
    ],
)
def test_voters_fire_on_whole_words_and_phrases(text, fired):
    voters = Voters(LEXICONS, PATTERNS)
    assert {
        name
        for name, vote in zip(voters.names, voters.vote(voters.count(text), len(text)))
        if vote
    } == fired


def test_classifies_unseen_texts_using_learned_stem(spark, model):
    assert [model.voters.signals[i] for i in model.voters.groups[LEARNED_LEXICON]] == [
        "zyx*"
    ]
    rows = model.score(
        documents(
            spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000, 1300)]
        )
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 10 < 2) and 0 <= row.score <= 1 for row in rows
    )


def test_learns_all_well_supported_terms_without_lexicon_size_limit(spark):
    slurs = sorted(
        {word for word in words("many", 20_000, "cdfhijrstuvwxyz") if len(word) == 8}
    )[:2100]
    toxic_texts = [f"{slur} {filler}" for slur in slurs for filler in VOCABULARY[:8]]
    clean_texts = [f"{VOCABULARY[i % 8]} {i}" for i in range(33_000)]
    labels = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ],
    )
    toxicity_model = fit_toxicity_model(
        documents(spark, enumerate(toxic_texts + clean_texts)), labels
    )
    test_docs = documents(
        spark,
        [
            *((1, f"{VOCABULARY[9]} {slur}") for slur in slurs),
            *((0, text) for text in clean_texts[:8]),
        ],
    )
    assert row_multiset(toxicity_model.score(test_docs), "doc_id", "predicted") == {
        (1, 1): 2100,
        (0, 0): 8,
    }


def test_classifier_overrides_lexicon_term_that_is_benign_in_corpus(spark, model):
    assert (
        model.score(documents(spark, [(1, f"{make_sample_text(7)} trash")]))
        .first()
        .predicted
        == 0
    )


def test_keeps_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    long_text = make_sample_text(5, 50_000)
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [(1, long_text)]
    docs = documents(spark, [*clean_rows, (1, long_text + " idiot scum" * 500)])
    assert row_multiset(model.drop_toxic(docs), "doc_id", "text") == Counter(clean_rows)
    assert row_multiset(
        model.score(docs.filter("coalesce(text, '') = ''")), "score", "predicted"
    ) == {(0.0, 0): 4}


@pytest.mark.parametrize("count", [0, 400])
def test_falls_back_to_predefined_voters_without_labels_or_documents(spark, count):
    train_docs = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(count)]
    )
    test_docs = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000, 1050)]
    )
    scored_df = fit_toxicity_model(train_docs, make_labels_df(spark, [])).score(
        test_docs
    )
    assert all(row.predicted == (row.doc_id % 10 == 0) for row in scored_df.collect())
