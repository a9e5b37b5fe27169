"""Generative label model that infers a latent label from noisy, correlated labelling functions.

Given the label, the labelling functions (LFs) form a dependency tree: each depends on the label and
on at most one other LF, so correlated LFs are not counted as independent evidence.
Expectation-maximisation fits the tree (Chow and Liu, 1968) and its probabilities to the counts of
vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6

# Pseudo-count, in documents, that shrinks an LF's parent-conditional rates to its per-label rate.
_SMOOTHING = 2.0


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Binary label model in which each labelling function (LF) votes for label 1 or abstains.

    Attributes:
        prior: the prior probability of label 1.
        parents: each LF's parent in the dependency tree; the root has none and points to itself.
        rates: ``rates[label, parent_vote, lf]`` is the probability that the LF votes.
        accuracies: the probability that the label is 1 given that an LF votes.
        correlations: the correlation matrix of the LFs, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labelled_counts: np.ndarray | None = None,
    ) -> LabelModel:
        """Fit the model to vote patterns (one per row) and their occurrence counts.

        ``labelled_counts[label, pattern]`` optionally counts documents with a known label. Labelled
        and unlabelled documents get equal total weight, so the labels have the same influence
        regardless of corpus size.
        """
        labelled_counts = (
            np.zeros((2, len(votes))) if labelled_counts is None else labelled_counts
        )
        scale = (
            labelled_counts.sum() / counts.sum()
            if labelled_counts.sum() and counts.sum()
            else 1.0
        )
        probs = 1 - 0.25 ** votes.sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                votes, labelled_counts + scale * counts * np.stack([1 - probs, probs])
            )
            prev_probs, probs = probs, model.posterior(votes)
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_probs = self.rates[
            :, votes[:, self.parents].astype(int), np.arange(votes.shape[1])
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(
            axis=2
        )
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior)))

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step: fit the model to the document counts in ``weights[label, pattern]``."""
        label_totals = weights.sum(axis=1)
        vote_counts = weights @ votes
        marginal_rates = (vote_counts.sum(axis=0) + 0.5) / (label_totals.sum() + 1)
        per_label_rates = (vote_counts + marginal_rates) / (label_totals[:, None] + 1)
        outcomes = np.stack([~votes, votes]).astype(float)
        # joint[label, a, b, i, j]: weighted count of documents where LF i outputs a and LF j outputs b.
        joint = np.einsum(
            "yp,api,bpj->yabij", weights, outcomes, outcomes, optimize=True
        )
        parents = _maximum_spanning_tree(_conditional_mutual_information(joint))
        lf_indices = np.arange(len(parents))
        parent_joint = joint[:, :, :, parents, lf_indices]
        smoothed_counts = parent_joint[:, :, 1] + _SMOOTHING * per_label_rates[:, None]
        rates = smoothed_counts / (parent_joint.sum(axis=2) + _SMOOTHING)
        rates = np.where(parents == lf_indices, per_label_rates[:, None], rates)
        prior = (label_totals[1] + 0.5) / (label_totals.sum() + 2)
        accuracies = (vote_counts[1] + prior) / (vote_counts.sum(axis=0) + 1)
        covariance = joint[:, 1, 1].sum(axis=0) - vote_counts.T @ (
            vote_counts / np.maximum(label_totals, 1)[:, None]
        )
        std = np.sqrt(np.maximum(covariance.diagonal(), _TOLERANCE))
        return cls(prior, parents, rates, accuracies, covariance / np.outer(std, std))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the unnormalised mutual information of each pair of LFs, conditional on the label."""
    joint = joint + _TOLERANCE
    expected = joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True)
    expected /= joint.sum(axis=(1, 2), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
