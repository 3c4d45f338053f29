"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clickflow.llm.features import SparseRows

_BATCH_SIZE = 64
_EPOCHS = 3
_MIN_STEPS = 200


@dataclass
class FactorizationMachine:
    """Logistic regression with pairwise feature interactions, modelled by latent factors.

    ``factors`` has shape ``(rank, num_features)``. With rank 0, this is a linear model.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions as (square of sum - sum of squares) / 2."""
        scaled = self.factors.take(rows.indices, axis=1) * rows.values
        sums = rows.reduce(scaled)
        pairwise = sum(np.square(sums) - rows.reduce(np.square(scaled))) / 2
        logits = (
            self.bias + rows.reduce(self.weights[rows.indices] * rows.values) + pairwise
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, scaled, sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        step_sizes: np.ndarray,
        rank: int,
        l2_penalty: float = 1e-4,
    ) -> FactorizationMachine:
        """Minimise the logistic loss using AdaGrad with per-feature step sizes.

        Training is deterministic. A model fitted on empty input always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, 0.01 if len(rows) else 0, (rank, len(step_sizes)))
        params = np.vstack([np.zeros(len(step_sizes)), factors]).astype(np.float32)
        model = cls(np.log(odds), params[0], params[1:])
        grad_sq_sum = params * 0
        bias_sq_sum = 0.0
        num_batches = -(-len(rows) // _BATCH_SIZE)
        for _ in range(
            max(_EPOCHS, -(-_MIN_STEPS // num_batches)) if num_batches else 0
        ):
            for batch in np.array_split(rng.permutation(len(rows)), num_batches):
                active, gradient, bias_gradient = model._gradient(
                    rows.take(batch), labels[batch]
                )
                gradient += l2_penalty * params[:, active]
                grad_sq_sum[:, active] += np.square(gradient)
                steps = (
                    step_sizes[active]
                    * gradient
                    / np.sqrt(grad_sq_sum[:, active] + 1e-3)
                )
                # Damp factor updates: factors multiply, so small steps change the score a lot.
                steps[1:] /= 4
                params[:, active] -= steps
                bias_sq_sum += bias_gradient**2
                model.bias -= 0.5 * bias_gradient / np.sqrt(bias_sq_sum + 1e-3)
        return model

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the active features, their weight and factor gradients, and the bias gradient."""
        probabilities, scaled, sums = self._forward(rows)
        errors = probabilities - labels
        w_grads = np.repeat(errors, rows.counts) * rows.values
        entry_grads = [
            w_grads,
            *(w_grads * (np.repeat(sums, rows.counts, axis=1) - scaled)),
        ]
        active, inverse = np.unique(rows.indices, return_inverse=True)
        gradient = [np.bincount(inverse, grads, len(active)) for grads in entry_grads]
        return active, np.array(gradient, np.float32), errors.sum()
