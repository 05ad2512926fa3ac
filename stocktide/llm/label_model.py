"""Generative label model for weakly supervised toxicity labels (data programming; Ratner et al., 2016).

Given the latent label, each labelling function (LF) depends on at most one parent LF. The strongest dependencies are
selected as a spanning forest (Chow and Liu, 1968), so LFs with correlated errors are not double-counted. All parameters
are fitted by expectation maximisation on the counts of distinct vote patterns, with known labels held fixed.
"""

from dataclasses import dataclass

import numpy as np

# Prior probability that an LF fires on a clean text and on a toxic text, respectively.
PRIOR_RATES = np.array([0.01, 0.3])
# Sample weight of a labelled text relative to an unlabelled one. Without it, the latent label could drift to another
# factor that separates the vote patterns, such as language.
LABEL_WEIGHT = 20
# Minimum log-likelihood gain above chance, in nats per toxic text, for two LFs to be treated as dependent.
MIN_DEPENDENCE = 0.02


@dataclass(frozen=True)
class LabelModel:
    """Fitted toxicity prevalence and class-conditional LF firing rates."""

    prevalence: float
    rates: np.ndarray
    """Firing rates, indexed by (label, LF)."""
    leaders: np.ndarray
    """Parent of each LF in the dependency forest; a root is its own parent."""
    led_rates: np.ndarray
    """Conditional firing rates, indexed by (label, parent vote, LF)."""

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 100,
    ) -> "LabelModel":
        """Fit to boolean ``votes``, where ``counts`` is the number of texts per row; unknown ``labels`` are NaN."""
        p_toxic = np.where(votes.any(axis=1), 0.9, 0.01)
        counts = np.where(np.isnan(labels), counts, LABEL_WEIGHT * counts)
        for _ in range(iterations):
            p_toxic = np.where(np.isnan(labels), p_toxic, labels)
            model = cls._most_likely(votes, np.stack([1 - p_toxic, p_toxic]) * counts)
            p_toxic = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated precision of each LF: the probability that a text is toxic given that the LF fires."""
        p_clean, p_toxic = self.rates * [[1 - self.prevalence], [self.prevalence]]
        return p_toxic / (p_clean + p_toxic)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        rates = self.led_rates[
            :, votes[:, self.leaders].astype(int), np.arange(len(self.leaders))
        ]
        p_clean, p_toxic = np.where(votes, rates, 1 - rates).prod(axis=2) * [
            [1 - self.prevalence],
            [self.prevalence],
        ]
        return p_toxic / (p_clean + p_toxic)

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        class_totals = weights.sum(axis=1)
        lf_indices = np.arange(votes.shape[1])
        rates = (weights @ votes + PRIOR_RATES[:, None]) / (class_totals[:, None] + 1)
        outcomes = np.stack([~votes, votes]).astype(float)
        # Indexed by (label, first LF's vote, second LF's vote, first LF, second LF).
        joint_counts = np.array(
            [
                [[(a.T * weight) @ b for b in outcomes] for a in outcomes]
                for weight in weights
            ]
        )
        parents = _build_dependency_forest(
            joint_counts,
            least_gain=np.log(class_totals.sum() + 2)
            + MIN_DEPENDENCE * class_totals[1],
        )
        parent_counts = joint_counts[..., parents, lf_indices]
        conditional_rates = (parent_counts[:, :, 1] + rates[:, None]) / (
            parent_counts.sum(axis=2) + 1
        )
        prevalence = (class_totals[1] + 0.1) / (class_totals.sum() + 1)
        return cls(
            prevalence,
            rates,
            parents,
            np.where(parents == lf_indices, rates[:, None], conditional_rates),
        )


def _build_dependency_forest(joint_counts: np.ndarray, least_gain: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of pairs with log-likelihood gain above ``least_gain``."""
    joint_counts = joint_counts + 1e-9
    marginal_product = joint_counts.sum(axis=1, keepdims=True) * joint_counts.sum(
        axis=2, keepdims=True
    )
    gains = (
        joint_counts
        * np.log(
            joint_counts
            * joint_counts.sum(axis=(1, 2), keepdims=True)
            / marginal_product
        )
    ).sum(axis=(0, 1, 2))
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), least_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
