"""Toxicity scoring with weak supervision.

1. Lexicons and patterns act as labeling functions (voters) on every document. Ground-truth labels, if
   available, are used to learn an additional lexicon.
2. Spark counts the vote combinations across the corpus. From these counts, a generative label model
   estimates the voters' accuracies and error correlations.
3. A logistic regression trained on the label model's posterior labels produces the score. Unlike the
   binary votes, it can weight individual terms, their counts and their density.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starflow.llm.batches import rowwise_arrow_udf
from starflow.llm.frames import approx_sample, workspace
from starflow.llm.label_model import LabelModel, fit_label_model
from starflow.llm.lexicon_mining import EXPLAINED_WEIGHT, mine_lexicon
from starflow.llm.voters import LEARNED_LEXICON, LEXICONS, PATTERNS, Voters

# Density is hits per _DENSITY_LENGTH characters. _EXTRA_LENGTH is added to the text length to smooth short texts.
_DENSITY_LENGTH, _EXTRA_LENGTH = 2000, 100


class _Featurizer:
    """Converts a text's signal counts and length into classifier features.

    Attributes:
        prior: The initial weights, which classify a text as non-toxic unless a voter fires.
        stiffness: The L2 regularization strength of each weight toward its prior. Highest for individual terms.
    """

    def __init__(self, voters: Voters):
        num_pools = len(voters.pools)
        num_groups = len(voters.groups)
        num_signals = len(voters.signals)
        self._pools = num_pools
        self._sums = np.zeros((num_pools + num_groups, num_signals))
        for row, signal_ids in zip(
            self._sums, (*voters.pools.values(), *voters.groups.values())
        ):
            row[list(signal_ids)] = 1
        self.prior = np.concatenate(
            [
                [-3],
                np.zeros(num_pools),
                np.full(num_pools, 6),
                np.zeros(num_groups + num_signals),
            ]
        )
        self.stiffness = np.concatenate(
            [
                np.full(1 + 2 * num_pools, 0.1),
                np.full(num_groups, 0.3),
                np.full(num_signals, 3),
            ]
        )

    def __call__(
        self, counts: Mapping[int, int], length: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse feature vector as (indices, values). Absent signals are zero and omitted."""
        signal_ids = np.fromiter(counts, int)
        hits = np.fromiter(counts.values(), float)
        sums = self._sums[:, signal_ids] @ hits
        densities = sums[: self._pools] * _DENSITY_LENGTH / (length + _EXTRA_LENGTH)
        signal_offset = 1 + len(densities) + len(sums)
        indices = np.concatenate([np.arange(signal_offset), signal_offset + signal_ids])
        return indices, np.append(1, np.log1p(np.concatenate([densities, sums, hits])))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: the voters, their label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores 0."""
        voters = self.voters
        featurizer = _Featurizer(self.voters)
        weights = self.weights

        def score_text(value: str | None) -> float:
            if not value:
                return 0.0
            feature_indices, feature_values = featurizer(
                voters.count(value), len(value)
            )
            return float(_sigmoid(feature_values @ weights[feature_indices]))

        return rowwise_arrow_udf(score_text, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` column and a ``predicted`` column: 1 if the score is at least 0.5, else 0."""
        return docs.withColumn("score", self.probability()).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged and including duplicates."""
        return docs.filter(self.probability() < 0.5)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 50_000,
    min_terms: int = 256,
) -> ToxicityModel:
    """Fit a model on ``docs`` and ``labels`` (``doc_id``, ``toxic`` as 0 or 1). ``labels`` may be empty.

    Votes are counted over all documents. The lexicon is mined from at most ``max_examples`` labeled
    documents, and the classifier is trained on about as many with posterior labels. The vocabulary includes
    every term with sufficient evidence, padded with weaker terms up to ``min_terms``.

    Label rows containing nulls are ignored, and an ID with conflicting labels is toxic. Documents with a null
    ID are unlabeled, those with null or empty text are skipped, and texts are deduplicated for lexicon mining.
    With no training data, a text is classified as toxic if any voter fires on it.
    """
    with workspace(docs.sparkSession) as persist:
        sampled_labels = persist(_sample_labels(labels, max_examples))
        texts = (
            docs.select("doc_id", "text")
            .filter("text != ''")
            .join(F.broadcast(sampled_labels), "doc_id", "left")
        )

        examples = persist(
            _weight_examples(
                texts.filter("label IS NOT NULL"), Voters(lexicons, patterns)
            )
        )
        learned_terms, extra_terms = mine_lexicon(
            examples, [*chain(*lexicons.values())], min_terms
        )
        persist.release(examples)
        voters = Voters(
            {**lexicons, LEARNED_LEXICON: learned_terms}, patterns, extra_terms
        )

        doc_votes = persist(_apply_voters(texts, voters))
        vote_counts = sorted(
            doc_votes.groupBy("votes", "label").count().collect(), key=str
        )
        label_model = fit_label_model(*_to_arrays(vote_counts, voters))
        sample = approx_sample(doc_votes, max_examples, F.col("lot")).groupBy(
            "votes", "label", "signals", "length"
        )
        weights = _train_classifier(
            sorted(sample.count().collect(), key=str), voters, label_model
        )
        return ToxicityModel(voters, label_model, weights)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic != 0)) AS label"))
    )
    return (
        approx_sample(doc_labels, size, F.col("doc_id"))
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(size)
    )


def _weight_examples(labeled_docs: DataFrame, voters: Voters) -> DataFrame:
    """Deduplicate and weight labeled texts. Toxic texts are downweighted for each signal they already match."""
    weight_udf = rowwise_arrow_udf(
        lambda text, label: (
            EXPLAINED_WEIGHT ** len(voters.count(text)) if label else 0.0
        ),
        "double",
    )
    texts = labeled_docs.groupBy("text").agg(F.max("label").alias("label"))
    return texts.select("text", weight_udf("text", "label").alias("weight"))


def _apply_voters(texts: DataFrame, voters: Voters) -> DataFrame:
    def vote_on_text(text: str) -> tuple[list[bool], list[tuple[int, int]], float]:
        counts = voters.count(text)
        # Bucket the lengths so that the many texts with no signals aggregate into a few training examples.
        return (
            voters.vote(counts, len(text)),
            sorted(counts.items()),
            2 ** round(math.log2(len(text)), 1),
        )

    schema = "votes array<boolean>, signals array<struct<signal: int, count: int>>, length double"
    doc_votes = texts.withColumn(
        "seen", rowwise_arrow_udf(vote_on_text, schema)("text")
    )
    return doc_votes.select(
        "label", F.xxhash64("doc_id", "text").alias("lot"), "seen.*"
    )


def _to_arrays(
    rows: list[Row], voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert aggregated rows to arrays of votes, counts and labels. Missing labels become NaN."""
    votes = np.array([row.votes for row in rows], bool).reshape(
        len(rows), len(voters.names)
    )
    return (
        votes,
        np.array([row["count"] for row in rows], float),
        np.array([row.label for row in rows], float),
    )


def _train_classifier(
    examples: list[Row], voters: Voters, label_model: LabelModel
) -> np.ndarray:
    """Minimize cross-entropy against the posterior labels using Newton's method with backtracking line search."""
    featurizer = _Featurizer(voters)
    if not examples:
        return featurizer.prior
    votes, counts, labels = _to_arrays(examples, voters)
    targets = label_model.posterior(votes, labels)
    sparse_vectors = [featurizer(dict(row.signals), row.length) for row in examples]
    row_indices = np.repeat(
        np.arange(len(examples)), [len(indices) for indices, _ in sparse_vectors]
    )
    feature_indices, feature_values = map(np.concatenate, zip(*sparse_vectors))

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, feature_values * weights[feature_indices])

    def rmatvec(
        row_weights: np.ndarray, values: np.ndarray = feature_values
    ) -> np.ndarray:
        return np.bincount(
            feature_indices, values * row_weights[row_indices], len(featurizer.prior)
        )

    def solve_newton_step(gradient: np.ndarray, variances: np.ndarray) -> np.ndarray:
        diagonal = rmatvec(variances, feature_values**2) + featurizer.stiffness
        return _solve_conjugate_gradient(
            lambda v: rmatvec(variances * matvec(v)) + featurizer.stiffness * v,
            diagonal,
            gradient,
        )

    def compute_loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        penalty = featurizer.stiffness @ (weights - featurizer.prior) ** 2 / 2
        return counts @ (np.logaddexp(0, margins) - targets * margins) + penalty

    weights = featurizer.prior
    for _ in range(50):
        scores = _sigmoid(matvec(weights))
        gradient = rmatvec(counts * (scores - targets)) + featurizer.stiffness * (
            weights - featurizer.prior
        )
        step = solve_newton_step(gradient, counts * scores * (1 - scores))
        if gradient @ step < 1e-9:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by preconditioned conjugate gradient, which avoids building the full Hessian."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= 1e-16 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
