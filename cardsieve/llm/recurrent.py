"""A bidirectional GRU with attention pooling (Yang et al., "Hierarchical Attention Networks
for Document Classification", 2016), including backpropagation and an Adam optimizer.

Arrays are laid out as (step, direction, feature, sequence), so that each gate is one contiguous block.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for `input_size` features per step and `hidden_size` units per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return one logit per sequence and a function that maps logit gradients to weight and input gradients.

    `inputs` has shape (step, sequence, feature). Steps where `mask` is false are padding, which attention ignores.
    """
    n_steps, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step].mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset, update = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        states[step + 1] = candidate + update * (states[step] - candidate)
        activations.append((reset, update, candidate, hidden_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -1e4)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_input_proj, d_hidden_proj = np.zeros(
            (2, n_steps, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_next_state = 0
        for step in reversed(range(n_steps)):
            reset, update, candidate, hidden_proj = activations[step]
            d_state = d_states[step] + d_next_state
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_input_proj[step] = np.concatenate(
                [d_candidate, d_reset, d_update], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            d_next_state = (
                d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        gradients = {
            "input": (d_input_proj @ bidir_inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfn,sn->f", outputs, d_attn_scores),
            "output": np.einsum("sfn,sn->f", outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = d_input_proj.mT @ weights["input"]
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using `gradients`."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
