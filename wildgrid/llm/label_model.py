"""A generative label model that combines votes from noisy labelling functions into a latent binary label probability.

Given the label, each labelling function depends on at most one other. The dependency tree connects the most correlated
functions (Chow and Liu 1968), so redundant votes are not double-counted. Expectation-maximisation learns the tree and
the probabilities from vote pattern counts. Known labels, if any, are held fixed during fitting.
"""

from dataclasses import dataclass

import numpy as np

from wildgrid.llm.linear import sigmoid

AGAINST, ABSTAIN, FOR = -1, 0, 1

_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``joint[label, i, j, a, b]`` is P(label, function i votes ``a - 1``, function j votes ``b - 1``)."""

    joint: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labelling function, excluding abstentions."""
        marginals = np.einsum("liiab->lia", self.joint)
        return (marginals[0, :, 0] + marginals[1, :, 2]) / marginals[:, :, [0, 2]].sum(
            axis=(0, 2)
        )

    @property
    def correlations(self) -> np.ndarray:
        """The mutual information of each pair of labelling functions, conditional on the label."""
        marginal_i = self.joint.sum(axis=4, keepdims=True)
        marginal_j = self.joint.sum(axis=3, keepdims=True)
        independent_joint = (
            marginal_i * marginal_j / self.joint.sum(axis=(3, 4), keepdims=True)
        )
        return (self.joint * np.log(self.joint / independent_joint)).sum(axis=(0, 3, 4))

    @property
    def dependencies(self) -> list[tuple[int, int]]:
        """The maximum spanning tree of ``correlations`` as (parent, child) edges, rooted at labelling function 0."""
        weights = self.correlations
        in_tree = np.arange(len(weights)) == 0
        edges = []
        while not in_tree.all():
            parent, child = divmod(
                int(np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax()),
                len(in_tree),
            )
            in_tree[child] = True
            edges.append((parent, child))
        return edges

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_idx = votes + 1
        log_prob = np.log(self.joint[:, 0, 0].sum(axis=2))[:, vote_idx[:, 0]]
        for parent, child in self.dependencies:
            pairwise = self.joint[:, parent, child]
            log_prob += np.log(pairwise / pairwise.sum(axis=2, keepdims=True))[
                :, vote_idx[:, parent], vote_idx[:, child]
            ]
        return sigmoid(log_prob[1] - log_prob[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_iterations: int = 20
) -> LabelModel:
    """Fit the model by EM. Each row of ``votes`` is a pattern with a count and a label, which is NaN if unknown."""
    one_hot = np.eye(3)[votes + 1]
    posterior = (votes.sum(axis=1) > 0).astype(float)
    for _ in range(num_iterations):
        posterior = np.where(np.isnan(labels), posterior, labels)
        weights = np.stack([1 - posterior, posterior]) * counts
        joint = (
            np.einsum("lp,pia,pjb->lijab", weights, one_hot, one_hot, optimize=True)
            + _PSEUDO_COUNT
        )
        model = LabelModel(joint / joint[:, 0, 0].sum())
        posterior = model.posterior(votes)
    return model
