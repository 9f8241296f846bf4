"""Generative label model that combines votes from noisy labelling functions (LFs) into probabilistic labels.

Each LF fires with one probability on positive rows and another on negative rows. Assuming independence
would double-count LFs with correlated errors, so each LF may also depend on one parent LF. The
dependencies form the maximum spanning forest of the within-class correlations (a tree-augmented
naive Bayes model; Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers", 1997).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudocounts by label (negative, positive) and vote (abstain, fire). The prior assumes each LF is informative.
_PRIOR_VOTE_COUNTS = np.array([[0.99, 0.01], [0.8, 0.2]])
# LFs with a weaker correlation are treated as independent.
_MIN_CORRELATION = 0.25
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Model parameters estimated by ``fit_label_model``.

    Attributes:
        prevalence: Fraction of rows that are positive.
        parents: Index of each LF's parent, or -1 if it has none.
        firing: Probability that an LF fires, indexed by label, LF and parent vote.
        accuracies: Precision of each LF, i.e. the fraction of its votes that are on positive rows.
        correlations: Pairwise LF correlations, conditional on the label.
    """

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(
        self, votes: np.ndarray, known_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability that each row is positive. Non-NaN ``known_labels`` override the estimate."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        log_odds = (
            log_lik_pos - log_lik_neg + np.log(self.prevalence / (1 - self.prevalence))
        )
        probs = np.exp(-np.logaddexp(0, -log_odds))
        return (
            probs
            if known_labels is None
            else np.where(np.isnan(known_labels), probs, known_labels)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximisation, given vote patterns, their counts and labels (NaN if unknown)."""
    posterior = np.where(
        np.isnan(known_labels), np.where(votes.any(axis=1), 0.9, 0.01), known_labels
    )
    for _ in range(_EM_ITERATIONS):
        model = _maximization_step(votes, np.stack([1 - posterior, posterior]) * counts)
        posterior = model.posterior(votes, known_labels)
    return model


def _maximization_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters from each vote pattern's negative and positive class weights (M-step)."""
    class_totals = weights.sum(axis=1)
    fire_counts = weights @ votes
    deviations = (
        votes - (fire_counts / np.maximum(class_totals, 1e-9)[:, None])[:, None, :]
    )
    covariances = np.einsum("yp,ypi,ypj->ij", weights, deviations, deviations)
    scales = np.sqrt(covariances.diagonal() + 1)
    correlations = covariances / np.outer(scales, scales)
    np.fill_diagonal(correlations, 1)

    parents = _spanning_forest(np.abs(correlations))
    parent_one_hot = _parent_votes(votes, parents)[:, :, None] == (0, 1)
    parent_counts = np.tensordot(weights, parent_one_hot, 1)
    joint_counts = np.tensordot(weights, parent_one_hot & votes[:, :, None], 1)
    firing_probs = (joint_counts + _PRIOR_VOTE_COUNTS[:, 1, None, None]) / (
        parent_counts + _PRIOR_VOTE_COUNTS.sum(axis=1)[:, None, None]
    )
    accuracies = (fire_counts[1] + _PRIOR_VOTE_COUNTS[1, 1]) / (
        fire_counts.sum(axis=0) + _PRIOR_VOTE_COUNTS[:, 1].sum()
    )
    return LabelModel(
        (class_totals[1] + 0.1) / (class_totals.sum() + 1),
        parents,
        firing_probs,
        accuracies,
        correlations,
    )


def _spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), _MIN_CORRELATION)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)
