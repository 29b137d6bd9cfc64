"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, ICML 2012), in NumPy.

The two preceding symbols predict an embedding, ``contexts[a] @ positions[0] + contexts[b] @ positions[1]``. A symbol's
logit is the dot product of that embedding and its ``targets`` row, plus its bias and its log unigram probability,
so an untrained model reduces to the unigram model. Each example is a trigram of the symbols at (t - 2, t - 1, t).
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.gated_attention import sigmoid

_NOISE_GROUP_SIZE = 16
_EXAMPLES_PER_MATMUL = 2**14


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(row_indices, column, n_rows) for column in values.T]
    )


class LogBilinear:
    """A log-bilinear model whose parameters are views of one flat vector, so that replicas can be averaged."""

    def __init__(
        self, unigram: np.ndarray, dimensions: int, parameters: np.ndarray | None = None
    ):
        self.unigram = unigram
        self.dimensions = dimensions
        table_size = len(unigram) * dimensions
        offsets = np.cumsum([table_size, table_size, 2 * dimensions**2, len(unigram)])
        self.parameters = (
            np.zeros(offsets[-1], np.float32)
            if parameters is None
            else parameters.astype(np.float32)
        )
        contexts, targets, positions, self.bias = np.split(
            self.parameters, offsets[:-1]
        )
        self.contexts = contexts.reshape(-1, dimensions)
        self.targets = targets.reshape(-1, dimensions)
        self.positions = positions.reshape(2, dimensions, dimensions)
        if parameters is None:
            self.parameters[: 2 * table_size] = np.random.default_rng(0).normal(
                0, 0.02, 2 * table_size
            )
            self.positions[:] = np.eye(dimensions)

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.unigram, self.dimensions, self.parameters)

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed noise-contrastive loss, given ``noise`` sampled from the unigram model.

        Each row of ``noise`` is shared by a group of consecutive examples, so scoring them is a small matrix product.
        """
        prev2, prev1, target = examples.T
        n_symbols = len(self.unigram)
        n_groups = len(noise)
        log_k = np.float32(np.log(noise.shape[1]))
        projected = self.contexts @ self.positions
        predicted = projected[0][prev2] + projected[1][prev1]
        target_embeddings = self.targets[target]
        d_pos = (
            sigmoid(
                np.einsum("nd,nd->n", predicted, target_embeddings)
                + self.bias[target]
                - log_k
            )
            - 1
        )

        grouped = np.zeros(
            (n_groups, -(-len(examples) // n_groups), self.dimensions), np.float32
        )
        grouped.reshape(-1, self.dimensions)[: len(examples)] = predicted
        noise_embeddings = self.targets[noise]
        d_neg = sigmoid(
            grouped @ noise_embeddings.transpose(0, 2, 1)
            + self.bias[noise][:, None]
            - log_k
        )
        d_neg.reshape(-1, noise.shape[1])[len(examples) :] = 0

        d_pred = (
            d_pos[:, None] * target_embeddings
            + (d_neg @ noise_embeddings).reshape(-1, self.dimensions)[: len(examples)]
        )
        d_projected = np.stack(
            [_sum_by_row(context, d_pred, n_symbols) for context in (prev2, prev1)]
        )
        d_noise = (d_neg.transpose(0, 2, 1) @ grouped).reshape(-1, self.dimensions)
        gradients = [
            (d_projected @ self.positions.transpose(0, 2, 1)).sum(axis=0),
            _sum_by_row(target, d_pos[:, None] * predicted, n_symbols)
            + _sum_by_row(noise.ravel(), d_noise, n_symbols),
            self.contexts.T @ d_projected,
            np.bincount(target, d_pos, n_symbols)
            + np.bincount(noise.ravel(), d_neg.sum(axis=1).ravel(), n_symbols),
        ]
        return np.concatenate([gradient.ravel() for gradient in gradients])


class Trainer:
    """Train a private copy of a model with Adagrad."""

    def __init__(
        self,
        model: LogBilinear,
        seed: int,
        noise_samples: int = 8,
        learning_rate: float = 0.1,
    ):
        self.model = LogBilinear(model.unigram, model.dimensions, model.parameters)
        self.examples_seen = 0
        self._random = np.random.default_rng(seed)
        self._noise_samples = noise_samples
        self._rate = learning_rate
        # A large initial accumulator prevents big updates to symbols seen in only a few examples.
        self._squares = np.full(len(model.parameters), 4.0)

    def learn(self, examples: np.ndarray, steps: int = 32) -> None:
        """Train for one pass over the shuffled examples, using at most ``steps`` mini-batches."""
        for batch in np.array_split(
            examples[self._random.permutation(len(examples))], min(steps, len(examples))
        ):
            noise_shape = -(-len(batch) // _NOISE_GROUP_SIZE), self._noise_samples
            noise = self._random.choice(
                len(self.model.unigram), noise_shape, p=self.model.unigram
            )
            gradient = self.model.gradient(batch, noise)
            self._squares += gradient**2
            self.model.parameters -= self._rate * gradient / np.sqrt(self._squares)
        self.examples_seen += len(examples)


@dataclass(frozen=True)
class NormalisedModel:
    """A model with the exact log of its softmax denominator precomputed for every pair of context symbols."""

    model: LogBilinear
    log_totals: np.ndarray

    @classmethod
    def of(cls, model: LogBilinear) -> "NormalisedModel":
        """Precompute all softmax denominators in one matrix product, since exp(logit) factors by context position."""
        logits2, logits1 = (
            (model.contexts @ position @ model.targets.T).astype(float)
            for position in model.positions
        )
        logits1 += model.bias + np.log(model.unigram)
        denominators = np.exp(logits2, out=logits2) @ np.exp(logits1, out=logits1).T
        return cls(model, np.log(denominators, out=denominators).astype(np.float32))

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each example."""
        model = self.model
        projected = self.model.contexts @ self.model.positions
        log_probs = []
        offsets = model.bias + np.log(model.unigram)
        for start in range(0, len(examples), _EXAMPLES_PER_MATMUL):
            prev2, prev1, target = examples[start : start + _EXAMPLES_PER_MATMUL].T
            dot_products = np.einsum(
                "nd,nd->n",
                projected[0][prev2] + projected[1][prev1],
                model.targets[target],
            )
            log_probs.append(
                dot_products + offsets[target] - self.log_totals[prev2, prev1]
            )
        return np.concatenate(log_probs)
