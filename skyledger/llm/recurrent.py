"""NumPy forward and backward passes for a bidirectional GRU with attention pooling over word windows.

The gates follow Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014), and
the pooling follows Yang et al., "Hierarchical attention networks for document classification" (2016).
Both directions are computed in one stacked array with axes (step, gate, direction, window, unit).
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

_RESET, _UPDATE, _PROPOSAL = range(3)


@dataclass(frozen=True)
class Trace:
    """Forward-pass outputs and the activations cached for backpropagation."""

    logits: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    values: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    y = np.tanh(0.5 * x)
    y += 1
    y *= 0.5
    return y


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for `input_size` input features and `hidden_size` units per direction.

    The update gate biases start at time scales of about 2 to 60 words so that evidence can accumulate.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (3, 2, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        ),
        "bias": np.zeros((3, 2, 1, hidden_size)),
        "attention": rng.normal(0, 0.1, (2, hidden_size)),
        "output": rng.normal(0, 0.1, (2, hidden_size)),
        "offset": np.zeros(1),
    }
    weights["bias"][_UPDATE] = -np.linspace(0, 4, hidden_size)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def project(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute the gate input projections once per distinct word, for reuse across windows."""
    return vectors @ weights["input"] + weights["bias"]


def forward(
    weights: Weights,
    projected: np.ndarray,
    windows: np.ndarray,
    keep_steps: bool = False,
) -> Trace:
    """Run the forward pass on `windows`: (step, window) indices into `projected`, right-padded with -1."""
    seq_len, batch_size = windows.shape
    bidir_indices = np.stack([windows, windows[::-1]], axis=1)
    mask = (bidir_indices >= 0)[..., None].astype(projected.dtype)
    is_unpadded = mask.all(axis=(1, 2, 3))
    vocab_size, hidden_size = projected.shape[2:]
    flat = projected.reshape(-1, hidden_size)
    offsets = vocab_size * np.arange(6).reshape(3, 2, 1)
    states = np.zeros((seq_len + 1, 2, batch_size, hidden_size), projected.dtype)
    steps = []
    for step, state in enumerate(states[:-1]):
        input_proj = flat.take(offsets + np.maximum(bidir_indices[step], 0), axis=0)
        hidden_proj = state @ weights["recurrent"]
        gates = sigmoid(input_proj[:_PROPOSAL] + hidden_proj[:_PROPOSAL])
        if not is_unpadded[step]:
            gates[_UPDATE] *= mask[step]
        candidate = np.tanh(
            input_proj[_PROPOSAL] + gates[_RESET] * hidden_proj[_PROPOSAL]
        )
        np.add(state, gates[_UPDATE] * (candidate - state), out=states[step + 1])
        if keep_steps:
            steps.append((gates, candidate, hidden_proj[_PROPOSAL]))

    readout = states[1:] @ np.stack([weights["attention"], weights["output"]], axis=2)
    scores, values = np.moveaxis(readout[:, 0] + readout[::-1, 1], 2, 0)
    scores = np.where(windows >= 0, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return Trace(
        (attention * values).sum(axis=0) + weights["offset"],
        states,
        steps,
        attention,
        values,
    )


def backward(
    weights: Weights,
    vectors: np.ndarray,
    windows: np.ndarray,
    trace: Trace,
    d_logits: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the per-window `d_logits` and return the weight and word vector gradients."""
    d_values = trace.attention * d_logits
    d_scores = d_values * (trace.values - (trace.logits - weights["offset"]))
    d_values, d_scores = (
        np.stack([d, d[::-1]], axis=1)[..., None] for d in (d_values, d_scores)
    )
    d_states = (
        d_values * weights["output"][:, None] + d_scores * weights["attention"][:, None]
    )

    d_input_proj = np.empty((len(windows), 3, *d_states.shape[1:]), d_states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step in reversed(range(len(windows))):
        (reset, update), candidate, hidden_proj = trace.steps[step]
        state = trace.states[step]
        d_state = d_state + d_states[step]
        d_gates = d_input_proj[step]
        d_gates[_PROPOSAL] = d_state * update * (1 - candidate**2)
        d_gates[_UPDATE] = d_state * (candidate - state) * update * (1 - update)
        d_gates[_RESET] = d_gates[_PROPOSAL] * hidden_proj * reset * (1 - reset)
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[_PROPOSAL] *= reset
        d_recurrent += state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights["recurrent"].swapaxes(2, 3)
        ).sum(axis=0)

    d_input_proj[:, :, 1] = d_input_proj[::-1, :, 1]
    d_token_proj = np.moveaxis(d_input_proj, 0, 2).reshape(3, 2, windows.size, -1)
    d_vectors = np.zeros_like(vectors)
    np.add.at(
        d_vectors,
        windows.ravel(),
        (d_token_proj @ weights["input"].swapaxes(2, 3)).sum(axis=(0, 1)),
    )
    gradients = {
        "input": vectors[windows.ravel()].T @ d_token_proj,
        "recurrent": d_recurrent,
        "bias": d_token_proj.sum(axis=2, keepdims=True),
        "attention": (d_scores * trace.states[1:]).sum(axis=(0, 2)),
        "output": (d_values * trace.states[1:]).sum(axis=(0, 2)),
        "offset": d_logits.sum(keepdims=True),
    }
    return gradients, d_vectors


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
