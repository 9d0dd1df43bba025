"""A small bidirectional GRU with attention pooling, implemented in NumPy.

Arrays are laid out as (step, feature, window), so that each time step takes a few operations on
contiguous memory for a whole batch of windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. GRU parameters have a leading axis for the two directions."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "from_input": init_weights(2, 3 * n_hidden, n_inputs),
        "from_state": init_weights(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention_keys": init_weights(n_hidden, 2 * n_hidden),
        "attention_query": init_weights(n_hidden),
        "output": init_weights(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows. Computes ``logits``, and gradients on demand.

    ``mask`` has shape (step, window) and is false on padding. Every window must have at least one
    unmasked step.
    """

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
    ) -> None:
        self._parameters = parameters
        self._inputs = inputs
        self._sweeps = [
            _GRUPass.run(
                parameters, direction, inputs[order], mask[order].astype(inputs.dtype)
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        self._states = np.concatenate(
            [
                gru_pass.states[1:][order]
                for gru_pass, order in zip(self._sweeps, _DIRECTIONS)
            ],
            axis=1,
        )
        self._keys = np.tanh(parameters["attention_keys"] @ self._states)
        scores = np.where(mask, parameters["attention_query"] @ self._keys, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tn,tfn->fn", self._attention, self._states)
        self.logits = parameters["output"] @ self._pooled + parameters["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate ``d_logits`` through time and return the parameter and input gradients."""
        weights = self._parameters
        attention = self._attention
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("fn,tfn->tn", d_pooled, self._states)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_keys = (
            d_scores[:, None]
            * weights["attention_query"][:, None]
            * (1 - self._keys**2)
        )
        d_states = attention[:, None] * d_pooled + weights["attention_keys"].T @ d_keys

        grads = {name: np.zeros_like(weights[name]) for name in _GRUPass.PARAMETERS}
        d_inputs = np.zeros(self._inputs.shape, self._inputs.dtype)
        for direction, d_pass_states in enumerate(np.split(d_states, 2, axis=1)):
            gru_pass = self._sweeps[direction]
            order = _DIRECTIONS[direction]
            d_input_proj, d_hidden_proj = gru_pass.unwind(
                weights["from_state"][direction], d_pass_states[order]
            )
            grads["from_input"][direction] = _sum_outer_products(
                d_input_proj, self._inputs[order]
            )
            grads["from_state"][direction] = _sum_outer_products(
                d_hidden_proj, gru_pass.states[:-1]
            )
            grads["gate_bias"][direction, :, 0] = d_input_proj.sum(axis=(0, 2))
            d_inputs[order] += weights["from_input"][direction].T @ d_input_proj
        return (
            grads
            | {
                "attention_keys": _sum_outer_products(d_keys, self._states),
                "attention_query": np.einsum("tn,tfn->f", d_scores, self._keys),
                "output": self._pooled @ d_logits,
                "output_bias": d_logits.sum(keepdims=True),
            },
            d_inputs,
        )


@dataclass(frozen=True)
class _GRUPass:
    """One direction of a GRU (Cho et al., 2014), with cached hidden states and activations."""

    PARAMETERS = ("from_input", "from_state", "gate_bias")

    states: np.ndarray
    activations: np.ndarray

    @classmethod
    def run(
        cls, weights: Parameters, direction: int, inputs: np.ndarray, mask: np.ndarray
    ) -> _GRUPass:
        """Run the GRU over the inputs. Padding zeroes the update gate, preserving the state."""
        w_input, w_hidden, bias = (weights[name][direction] for name in cls.PARAMETERS)
        n_hidden = w_hidden.shape[1]
        states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[2]), inputs.dtype)
        activations = np.empty(
            (len(inputs), 3 * n_hidden, inputs.shape[2]), inputs.dtype
        )
        for step, (state, gates) in enumerate(zip(states, activations)):
            np.add(w_input @ inputs[step], bias, out=gates)
            hidden_proj = w_hidden @ state
            gates[: 2 * n_hidden] = sigmoid(
                gates[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden]
            )
            update, reset, candidate = gates.reshape(3, n_hidden, -1)
            update *= mask[step]
            np.tanh(candidate + reset * hidden_proj[2 * n_hidden :], out=candidate)
            np.add(state, update * (candidate - state), out=states[step + 1])
        return cls(states, activations)

    def unwind(
        self, w_hidden: np.ndarray, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time; return the gradients of the input and hidden projections."""
        update, reset, candidate = np.split(self.activations, 3, axis=1)
        prev_states = self.states[:-1]
        n_hidden = w_hidden.shape[1]
        dh_dupdate = (candidate - prev_states) * update * (1 - update)
        dh_dcandidate = update * (1 - candidate**2)
        dh_dreset = (
            dh_dcandidate
            * (w_hidden[2 * n_hidden :] @ prev_states)
            * reset
            * (1 - reset)
        )
        d_input_proj = np.stack([dh_dupdate, dh_dreset, dh_dcandidate], axis=1)
        d_hidden_proj = np.stack([dh_dupdate, dh_dreset, dh_dcandidate * reset], axis=1)

        d_hidden = np.zeros_like(prev_states[0])
        for step in reversed(range(len(prev_states))):
            d_hidden += d_states[step]
            d_input_proj[step] *= d_hidden
            d_hidden_proj[step] *= d_hidden
            d_hidden *= 1 - update[step]
            d_hidden += w_hidden.T @ d_hidden_proj[step].reshape(3 * n_hidden, -1)
        return d_input_proj.reshape(self.activations.shape), d_hidden_proj.reshape(
            self.activations.shape
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with weight decay. Updates parameters in place."""

    def __init__(self, parameters: Parameters, weight_decay: float) -> None:
        self._parameters = parameters
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-4
            self._parameters[name] -= learning_rate * (
                mean / scale + self._decay * self._parameters[name]
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
