"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window), so each gate is a contiguous slice. Both
directions are computed together along an extra axis.
"""

from collections.abc import Callable

import numpy as np

from batledger.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for `hidden_size` units in each direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "state": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "keys": sample_normal(hidden_size, 2 * hidden_size),
        "query": sample_normal(hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "intercept": np.zeros(1, np.float32),
    }


def bias_attention_to_inputs(weights: Weights, input_slice: slice) -> None:
    """Set initial weight signs in place so high values of these inputs increase all hidden states
    and attention scores. Training then needs few examples and generalizes to higher values.
    """
    _, update, candidate = np.split(weights["input"][:, :, input_slice], 3, axis=1)
    for values, sign in (
        (update, -1),
        (candidate, 1),
        (weights["keys"], 1),
        (weights["query"], 1),
    ):
        np.copysign(values, sign, out=values)


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logit of each window and a function that backpropagates the loss gradient.

    `attention_mask` (step, window) marks the non-padding steps. The backward function returns the
    gradients with respect to the weights and the inputs.
    """
    states, gru_backward = _run_recurrence(
        weights, np.stack([inputs, inputs[::-1]], axis=1)
    )
    outputs = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
    keys = np.tanh(weights["keys"] @ outputs)
    scores = np.where(attention_mask, weights["query"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tfb->fb", attention, outputs)
    logits = weights["output"] @ pooled

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_scores = (
            d_logits
            * attention
            * (weights["output"] @ outputs - logits)
            * attention_mask
        )
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_outputs = weights["output"][:, None] * (d_logits * attention)[:, None]
        d_forward, d_reverse = np.split(
            d_outputs + weights["keys"].T @ d_keys, 2, axis=1
        )
        gradients, d_inputs = gru_backward(
            np.stack([d_forward, d_reverse[::-1]], axis=1)
        )
        gradients |= {
            "keys": _sum_outer_products(d_keys, outputs),
            "query": np.einsum("tb,tkb->k", d_scores, keys),
            "output": pooled @ d_logits,
            "intercept": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return logits + weights["intercept"], backward


def _run_recurrence(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return all states and a backward function for (step, direction, feature, window) inputs."""
    hidden_size = weights["state"].shape[-1]
    input_proj = weights["input"] @ inputs + weights["bias"]
    states = np.zeros(
        (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), input_proj.dtype
    )
    cache = []
    for t, input_proj_t in enumerate(input_proj):
        state_proj = weights["state"] @ states[t]
        gates = sigmoid(
            input_proj_t[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        reset, update, recurrent_term = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            state_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(input_proj_t[:, 2 * hidden_size :] + reset * recurrent_term)
        states[t + 1] = candidate + update * (states[t] - candidate)
        cache.append((reset, update, recurrent_term, candidate))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_input_proj = np.empty_like(input_proj)
        d_state_proj = np.empty_like(input_proj)
        d_carry = 0
        for t, (reset, update, recurrent_term, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_states[t] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[t] - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj[t] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj[t] = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_carry = d_state * update + weights["state"].mT @ d_state_proj[t]
        gradients = {
            "input": _sum_outer_products(d_input_proj, inputs),
            "state": _sum_outer_products(d_state_proj, states[:-1]),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        }
        return gradients, weights["input"].mT @ d_input_proj

    return states[1:], backward


def _sum_outer_products(gradients: np.ndarray, activations: np.ndarray) -> np.ndarray:
    return (gradients @ activations.mT).sum(axis=0)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] *= 1 - self._decay
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
