from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from starflow.llm.language import codewords, fit_language_model
from tests.llm.support import documents, with_conflicting_columns, words
from tests.support import row_multiset, make_df

# Synthetic languages. The first nine share an alphabet and differ only in their syllables.
ALPHABETS = {
    **{f"l{i}": "aeiklmnostu" for i in range(9)},
    "greek": "αβγδεικλμνο",
    "han": "山水火木金土日月",
}


def sentence(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = [word[:3] for word in words(language, 25, ALPHABETS[language])]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (sentence(language, seed), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    rows += [(sentence("l0", seed), "l0") for seed in range(1000)] + [
        (None, "l1"),
        ("abc", None),
        ("123", "digits"),
    ]
    return fit_language_model(make_labelled_df(spark, rows), examples_per_language=100)


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codebook = codewords(languages)
    assert (
        min(
            np.mean(left != right)
            for left, right in itertools.combinations(codebook, 2)
        )
        >= 0.3
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    true_labels = list(ALPHABETS) * 10
    texts = [
        sentence(language, 5000 + i).upper() for i, language in enumerate(true_labels)
    ]
    rows = model.identify(documents(spark, enumerate(texts))).collect()
    assert model.languages == sorted(ALPHABETS)
    assert all(
        row.lang_pred == true_labels[row.doc_id]
        and 0.9 < row.score <= 1
        and not row.ambiguous
        for row in rows
    )


def test_decode_corrects_bit_errors_and_breaks_ties_by_name(model):
    for language, codeword in zip(model.languages, model.codewords):
        assert (
            model.decode(3 * np.concatenate([-codeword[:4], codeword[4:]]))[0]
            == language
        )
    assert model.decode(np.zeros(model.codewords.shape[1])) == (
        "greek",
        pytest.approx(1 / len(ALPHABETS)),
        True,
    )


def test_mixed_language_text_is_ambiguous_and_long_text_is_not_truncated(spark, model):
    texts = [
        f"{sentence('l1', 1, l1_len)} {sentence('l2', 2, l2_len)}"
        for l1_len, l2_len in ((300, 300), (3000, 90_000))
    ]
    mixed_row, long_row = (
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert mixed_row.ambiguous and mixed_row.lang_pred in ("l1", "l2")
    assert (long_row.lang_pred, long_row.ambiguous) == ("l2", False)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ 😀 _")]
    assert row_multiset(
        model.identify(documents(spark, rows)), "lang_pred", "score", "ambiguous"
    ) == {("und", 0.0, True): 4}
    assert model.identify(documents(spark, [(1, "ж")])).first().lang_pred in ALPHABETS
    assert model.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, examples, expected):
    predictions_df = fit_language_model(make_labelled_df(spark, examples)).identify(
        documents(spark, [(1, "xyz")])
    )
    assert row_multiset(predictions_df, "lang_pred", "score") == Counter([expected])
