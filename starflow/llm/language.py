"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each bit has a binary classifier over character n-grams that
separates the languages with that bit set from the rest. The predicted language is the one whose codeword
is nearest to the classifier margins, which tolerates a few bit errors. The distance is a per-bit loss,
weighted by that classifier's accuracy on the language (Escalera, Pujol and Radeva, "On the Decoding
Process in Ternary Error-Correcting Output Codes", 2010).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import map_arrow_batches, rowwise_arrow_udf
from starflow.llm.frames import with_struct_fields

UNDETERMINED = "und"
# The model has a row per language and hashed n-gram, so a higher-cardinality ``lang`` column is rejected as invalid.
MAX_LANGUAGES = 500

_LONGEST_GRAM = 4
_HASH_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)
# Confidence grows with text length up to this many n-grams. Beyond that, only the mean log odds matter.
_MAX_EVIDENCE_NGRAMS = 200
# Inverse softmax temperature that converts codeword distances to log odds.
_SHARPNESS = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """Bit classifiers and code matrix produced by ``fit_language_model``.

    Attributes:
        codewords: Code matrix with one row of -1 and 1 values per language.
        weights: Log odds for each bit, with one row per hashed n-gram.
        reliability: Weight of each bit in the distance to each language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(
        self, margins: np.ndarray, min_prob_gap: float = 0.9
    ) -> tuple[str, float, bool]:
        """Return the nearest language, its probability, and whether the top-two gap is below ``min_prob_gap``."""
        distances = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        odds = np.exp(_SHARPNESS * (distances.min() - distances))
        top_prob, second_prob, *_ = *sorted(odds / odds.sum(), reverse=True), 0.0
        return (
            self.languages[distances.argmin()],
            float(top_prob),
            bool(top_prob - second_prob < min_prob_gap),
        )

    def identify(self, docs: DataFrame, min_prob_gap: float = 0.9) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based only on each row's full text.

        Text that is null or has no letters is labelled ``und``, scored 0 and flagged as ambiguous, as is all
        text if the model has no languages. Ties go to the first language by name. No shuffle is required.
        """

        def predict(text: str | None) -> tuple[str, float, bool]:
            ngrams = _hashed_ngrams(text)
            if not len(ngrams) or not self.languages:
                return UNDETERMINED, 0.0, True
            return self.decode(_margins(ngrams, self.weights), min_prob_gap)

        return with_struct_fields(
            docs,
            rowwise_arrow_udf(
                predict, "lang_pred string, score double, ambiguous boolean"
            )("text"),
        )


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 20_000, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    The classifiers are naive Bayes models, fitted on a sample of about ``examples_per_language`` full
    texts per language. All counting runs in Spark; only the aggregates are collected to the driver.
    """
    labelled = (
        docs.select("text", "lang").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    codebook = codewords(len(doc_counts), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages, codebook, np.zeros((1 << _HASH_BITS, 0), np.float32), codebook
        )

    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
    )
    doc_count = F.lit(list(doc_counts.values()))[F.col("language")]
    examples = indexed.filter(
        F.pmod(F.xxhash64(F.lit(seed), "text"), doc_count) < examples_per_language
    )
    weights = _fit_bit_classifiers(examples, codebook)
    return LanguageModel(
        languages,
        codebook,
        weights,
        _classifier_reliability(examples, codebook, weights),
    )


def codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or pick the best-separated of 200 random codes for more."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return ((splits >> np.arange(n_languages)[:, None]) & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def _hashed_ngrams(text: str | None) -> np.ndarray:
    """Hash the character n-grams of the lowercased text, collapsing each run of non-letters to one separator."""
    code_points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.empty(0, np.uint32)
    code_points = np.where(is_letter, code_points, np.uint32(1))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes_by_order = [code_points * _MULTIPLIER]
    for offset in range(1, _LONGEST_GRAM):
        hashes_by_order.append(
            (hashes_by_order[-1][:-1] + code_points[offset:]) * _MULTIPLIER
        )
    return np.concatenate(hashes_by_order) >> (32 - _HASH_BITS)


def _margins(ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    chunks = (
        ngrams[start : start + len(weights)]
        for start in range(0, len(ngrams), len(weights))
    )
    total = sum(
        np.einsum("gb->b", weights.take(chunk, axis=0)).astype(float)
        for chunk in chunks
    )
    return total / len(ngrams) * math.sqrt(min(len(ngrams), _MAX_EVIDENCE_NGRAMS))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for text, language in zip(*batch.columns):
            np.add.at(counts[language.as_py()], _hashed_ngrams(text.as_py()), 1)
    for language, totals in counts.items():
        ngrams = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "language": np.full(len(ngrams), language),
                "gram": ngrams,
                "count": totals[ngrams],
            }
        )


def _fit_bit_classifiers(examples: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log odds for each bit, weighting the languages on each side of a bit equally."""
    partial_counts = map_arrow_batches(
        examples, _count_ngrams, "language long, gram long, count long"
    )
    language_ids, ngrams, counts = map(
        np.asarray,
        partial_counts.groupBy("language", "gram").sum("count").toArrow().columns,
    )
    frequencies = np.zeros((len(codebook), 1 << _HASH_BITS))
    frequencies[language_ids, ngrams] = counts
    # Apply the same additive smoothing to every language so that unseen n-grams favour none of them.
    frequencies = (
        frequencies / np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
        + 0.01 / frequencies.shape[1]
    )
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (codebook > 0, codebook < 0)
    )
    return np.log(pos_probs / neg_probs).astype(np.float32)


def _classifier_reliability(
    examples: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalised to sum to 1 per language."""

    def find_correct_bits(text: str, language: int) -> list[int]:
        ngrams = _hashed_ngrams(text)
        return (
            np.flatnonzero(_margins(ngrams, weights) * codebook[language] > 0).tolist()
            if len(ngrams)
            else []
        )

    correct_bits = examples.select(
        "language",
        F.explode(
            rowwise_arrow_udf(find_correct_bits, "array<int>")("text", "language")
        ).alias("bit"),
    )
    correct_counts = np.ones(codebook.shape)
    for language, bit, count in (
        correct_bits.groupBy("language", "bit").count().collect()
    ):
        correct_counts[language, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
