"""A conditional random field (CRF) on a cyclic graph, with inference and training by loopy belief propagation.

Arrays are indexed by label on their leading axes and by node or edge on their last axis.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE, _PATIENCE = 0.02, 10
_STEP = 1.0
_MOMENTUM = 0.85
_PRIOR_PRECISION = 0.01
_LEAST_DOUBT = 0.02


@dataclass(frozen=True)
class FeatureGraph:
    """Node ``features`` (one row per template), with the endpoints (``ends``) and types (``kinds``) of the edges.

    ``voices`` scales the log message from each edge's second endpoint to its first, and defaults to 1.
    """

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    voices: np.ndarray | float = 1.0


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF with a node weight per label and feature, and an edge weight per label pair and edge type.

    Pairs of equal labels always have weight 0, so edges only propagate node evidence and never create any, however
    many edges there are.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: FeatureGraph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(graph)[0], 0)

    def _propagate(self, graph: FeatureGraph) -> tuple[np.ndarray, np.ndarray]:
        """Run loopy sum-product and return the log beliefs and log messages (all forward, then all backward).

        Each iteration recomputes only the messages from nodes updated in the previous one, until none are active.
        Oscillating messages are increasingly damped, so the loop terminates without limiting propagation distance.
        """
        beliefs = sum(
            self.node_weights.take(template, axis=1) for template in graph.features
        )
        n_edges = len(graph.kinds)
        n_kinds = self.edge_weights.shape[2]
        sender = graph.ends.ravel()
        receiver = graph.ends[::-1].ravel()
        kinds = np.concatenate([graph.kinds, graph.kinds + n_kinds])
        potentials = np.exp(
            np.concatenate(
                [self.edge_weights, self.edge_weights.transpose(1, 0, 2)], axis=2
            )
        )
        messages = np.zeros((len(beliefs), 2 * n_edges), beliefs.dtype)
        active = np.arange(2 * n_edges)
        message_scales = np.ones(2 * n_edges, beliefs.dtype)
        update_counts = np.zeros(2 * n_edges, beliefs.dtype)
        message_scales[n_edges:] = graph.voices
        while len(active):
            cavity_beliefs = beliefs.take(sender[active], axis=1) - messages.take(
                active - n_edges, axis=1
            )
            outgoing = np.einsum(
                "ae,abe->be",
                _softmax(cavity_beliefs, 0),
                potentials.take(kinds[active], axis=2),
            )
            damping = 1 + update_counts[active] // _PATIENCE
            delta = (
                message_scales[active] * np.log(outgoing / outgoing.sum(axis=0))
                - messages.take(active, axis=1)
            ) / damping
            for label, label_delta in enumerate(delta):
                messages[label, active] += label_delta
                np.add.at(beliefs[label], receiver[active], label_delta)
            changed = active[
                np.abs(delta).max(axis=0) > _TOLERANCE * message_scales[active]
            ]
            update_counts[changed] += 1
            needs_update = np.zeros(beliefs.shape[1], bool)
            needs_update[receiver[changed]] = needs_update[
                sender[changed[update_counts[changed] > _PATIENCE]]
            ] = True
            active = np.flatnonzero(needs_update[sender])
        return beliefs, messages

    def gradients(
        self, graph: FeatureGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and edge gradients of the log likelihood of ``labels``: observed minus expected counts."""
        beliefs, messages = self._propagate(graph)
        (left, right), (forward, backward) = graph.ends, np.split(messages, 2, axis=1)
        observed = (np.arange(len(beliefs))[:, None] == labels).astype(beliefs.dtype)
        node_residuals = np.tile(observed - _softmax(beliefs, 0), len(graph.features))
        node_gradients = [
            np.bincount(graph.features.ravel(), row, self.node_weights.shape[1])
            for row in node_residuals
        ]
        joint = (beliefs.take(left, axis=1) - backward)[:, None] + (
            beliefs.take(right, axis=1) - forward
        )
        expected = _softmax(joint + self.edge_weights.take(graph.kinds, axis=2), (0, 1))
        edge_residuals = (
            observed.take(left, axis=1)[:, None] * observed.take(right, axis=1)
            - expected
        )
        edge_residuals[np.diag_indices(len(beliefs))] = 0
        return (
            np.array(node_gradients),
            edge_residuals
            @ np.eye(self.edge_weights.shape[2], dtype=edge_residuals.dtype)[
                graph.kinds
            ],
        )


def fit_crf(
    graph: FeatureGraph,
    labels: np.ndarray,
    n_labels: int,
    allow_positive: np.ndarray,
    n_kinds: int,
    steps: int = 30,
) -> ConditionalRandomField:
    """Fit a CRF by maximising the likelihood under a Gaussian prior, using projected AdaGrad with momentum.

    Label 0 is the default and its node weights are fixed at zero. Only features flagged in ``allow_positive`` can have
    positive weights for the other labels; the rest are constrained to be negative.
    """
    shapes = (n_labels, len(allow_positive)), (n_labels, n_labels, n_kinds)
    weights, velocities, squared_grad_sums = (
        [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
    )
    crf = ConditionalRandomField(*weights)
    for _ in range(steps):
        for params, velocity, squared_grad_sum, gradient in zip(
            weights, velocities, squared_grad_sums, crf.gradients(graph, labels)
        ):
            gradient = gradient - _PRIOR_PRECISION * params
            squared_grad_sum += gradient**2
            velocity *= _MOMENTUM
            velocity += _STEP * gradient / np.sqrt(squared_grad_sum + 1)
            params += velocity
        crf.node_weights.clip(
            max=np.where(allow_positive, np.inf, -_LEAST_DOUBT), out=crf.node_weights
        )
        crf.node_weights[0] = 0
        crf.edge_weights.clip(max=0, out=crf.edge_weights)
    return crf


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis))
    return exp_scores / exp_scores.sum(axis=axis)
