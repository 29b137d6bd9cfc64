"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018), in NumPy.

Each bag of instances has one label. Instances are encoded and weighted within their bag by gated attention, and the
weighted mean of the encodings is scored. Bags are passed as one matrix of instance rows plus an array of bag sizes.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.words import concat_ranges

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch of non-empty bags that caches activations for backpropagation."""

    def __init__(self, weights: Weights, instances: np.ndarray, sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._starts = np.cumsum(sizes) - sizes
        self._bag = np.repeat(np.arange(len(sizes)), sizes)
        self._encoded = np.tanh(
            instances @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, self._starts)[self._bag]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self._starts)[self._bag]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, self._starts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss over the bags."""
        weights = self._weights
        content = self._content
        gate = self._gate
        d_logits = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logits, weights["output"])[self._bag]
        d_attn_logits = self.attention * (
            (self._encoded - self._pooled[self._bag]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_via_attn = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoded = self.attention[:, None] * d_pooled + d_encoded_via_attn
        d_preactivation = d_encoded * (1 - self._encoded**2)
        return {
            "encoder": self._instances.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": self._encoded.T @ d_content,
            "gate": self._encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logits @ self._pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and AdamW hyperparameters. The learning rate decays linearly to zero."""

    hidden: int = 32
    gates: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.1
    seed: int = 0

    def initial_weights(self, n_features: int, prior: float) -> Weights:
        """Return random initial weights that give every bag a score of ``prior``."""
        rng = np.random.default_rng(self.seed)
        shapes = {
            "encoder": (n_features, self.hidden),
            "content": (self.hidden, self.gates),
            "gate": (self.hidden, self.gates),
            "attention": (self.gates,),
        }
        weights = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(self.hidden),
            "output": np.zeros(self.hidden),
        }
        weights["output_bias"] = np.log([prior / (1 - prior)])
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def fit(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Train on bags labelled 0 or 1. If either class is missing, every bag scores the smoothed label mean."""
        weights = self.initial_weights(
            instances.shape[1], (labels.sum() + 1) / (len(labels) + 2)
        )
        if len(set(labels)) < 2:
            return weights
        rng = np.random.default_rng(self.seed)
        starts = np.cumsum(sizes) - sizes
        exp_avg = dict.fromkeys(weights, 0.0)
        exp_avg_sq = dict.fromkeys(weights, 0.0)
        for step in range(1, self.steps + 1):
            bags = rng.integers(len(sizes), size=self.bags_per_step)
            rows = np.repeat(starts[bags], sizes[bags]) + concat_ranges(sizes[bags])
            learning_rate = self.learning_rate * (1 - (step - 1) / self.steps)
            for name, gradient in (
                ForwardPass(weights, instances[rows], sizes[bags])
                .gradients(labels[bags])
                .items()
            ):
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-3)
                )
                weights[name] -= learning_rate * (
                    update + self.weight_decay * weights[name]
                )
        return weights
