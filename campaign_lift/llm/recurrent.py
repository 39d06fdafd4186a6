"""A gated recurrent language model in NumPy, as one task trains or applies it.

Tokens are numbered by falling frequency and cut into equal classes. The output is factored as
P(class | state) * P(token | class, state) (Goodman, 2001), so a step costs the square root of the
vocabulary. Token 0 ends a document; as an input it starts the next one from a zero state.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from campaign_lift.functions.shipping import register_module_by_value
from campaign_lift.llm.optimizer import Adam
from campaign_lift.llm.strings import lengths_to_offsets, segment_ids

register_module_by_value(__name__)

END = 0

_TOKENS_PER_WINDOW = 8192


class Network(NamedTuple):
    """The parameters. The first axis of the gate arrays is the update gate, the reset gate and the proposal."""

    embeddings: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    token_weights: np.ndarray
    token_biases: np.ndarray

    def flatten(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self])

    def like(self, flat: np.ndarray) -> Network:
        """A network of this shape whose arrays are views of ``flat``."""
        parts = np.split(
            flat, lengths_to_offsets([values.size for values in self])[1:-1]
        )
        return Network(
            *(
                part.reshape(values.shape)
                for part, values in zip(parts, self, strict=True)
            )
        )


def init_unigram_network(counts: np.ndarray, hidden: int, seed: int = 0) -> Network:
    """An untrained network that predicts the add-one frequencies of ``counts``, given per class and token."""
    random, (classes, size) = np.random.default_rng(seed), counts.shape
    per_class = (counts + 1.0).sum(axis=1, keepdims=True)
    network = Network(
        embeddings=random.normal(0, 0.1, (classes * size, hidden)),
        input_weights=random.normal(0, hidden**-0.5, (3, hidden, hidden)),
        state_weights=random.normal(0, 0.5 * hidden**-0.5, (3, hidden, hidden)),
        gate_biases=np.zeros((3, 1, hidden)),
        class_weights=np.zeros((classes, hidden)),
        class_biases=np.log(per_class / per_class.sum()),
        token_weights=np.zeros((classes, size, hidden)),
        token_biases=np.log((counts + 1.0) / per_class)[..., None],
    )
    return network.like(network.flatten().astype(np.float32))


def log_likelihoods(
    network: Network, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log of the chance of each document, whose last token must be ``END``.

    All documents advance together, longest first, so a step's live states are a prefix. The output
    layer runs on windows of steps, and the states are carried from each window to the next.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    steps = lengths_to_offsets(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    )
    layers = _FusedLayers(network)
    state = np.zeros((layers.hidden, len(lengths)), network.embeddings.dtype)
    totals = np.zeros(len(lengths))
    windows = np.flatnonzero(np.diff(steps[:-1] // _TOKENS_PER_WINDOW, prepend=-1))
    for first, end in pairwise([*windows, len(steps) - 1]):
        bounds = steps[first : end + 1] - steps[first]
        step = segment_ids(bounds)
        documents = order[np.arange(len(step)) - bounds[step]]
        places = offsets[documents] + first + step
        embedded = layers.embeddings.take(tokens[places - 1], axis=0)
        states = np.ones_like(embedded)
        for low, high in pairwise(bounds.tolist()):
            state = layers.advance(embedded[low:high], state[:, : high - low])[0]
            states[low:high, :-1] = state.T
        prediction = _Prediction(layers, states, tokens[places])
        totals += np.bincount(
            documents[prediction.order], prediction.log_chances, len(totals)
        )
    return totals


def train(
    network: Network, tokens: np.ndarray, window: int, updates: int, rate: float
) -> Network:
    """One pass of truncated backpropagation through time over whole documents laid end to end.

    The tokens are cut into as many lanes as give about ``updates`` windows. States are carried from
    one window to the next, but gradients stop at its start. The rate falls linearly to zero.
    """
    lanes = -(-len(tokens) // (window * updates))
    length = -(-len(tokens) // lanes)
    targets, inputs = (
        np.resize(values, (lanes, length)).T for values in (tokens, np.roll(tokens, 1))
    )
    flat = network.flatten()
    network = network.like(flat)
    optimizer = Adam([flat], rate)
    state = np.zeros((lanes, network.embeddings.shape[1]), flat.dtype)
    for first in range(0, length, window):
        steps = slice(first, first + window)
        _, slopes, state = compute_gradients(
            network, inputs[steps], targets[steps], state
        )
        optimizer.rate = rate * (1 - first / length)
        optimizer.step([slopes.flatten()])
    return network


def compute_gradients(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Network, np.ndarray]:
    """The mean loss of a window of (steps, lanes) tokens, its gradient, and the states after the window."""
    layers = _FusedLayers(network)
    slopes = Network(*map(np.zeros_like, network))
    embedded = layers.embeddings.take(inputs, axis=0)
    continues = (inputs != END).astype(state.dtype)
    state = state.T.copy()
    states = np.ones_like(embedded)
    history = []
    for step in range(len(inputs)):
        before = state * continues[step]
        state, *inner = layers.advance(embedded[step], before)
        states[step, :, :-1] = state.T
        history.append((before, *inner))

    prediction = _Prediction(layers, states.reshape(inputs.size, -1), targets.ravel())
    from_output = prediction.backward(slopes).reshape(*inputs.shape, -1)
    input_slopes = np.zeros_like(layers.from_input)
    state_slopes = np.zeros_like(layers.from_state)
    carried = np.zeros_like(state)
    to_embedded = np.empty_like(from_output)
    to_gates = np.empty((3 * layers.hidden, inputs.shape[1]), state.dtype)
    to_update, to_reset, to_proposal = np.split(to_gates, 3)
    for step in reversed(range(len(inputs))):
        before, update, reset, proposal, recalled, change = history[step]
        total = carried + from_output[step].T
        replaced = total * update
        retained = total - replaced
        np.multiply(replaced, 1 - proposal * proposal, out=to_proposal)
        to_recalled = to_proposal * reset
        np.multiply(retained, change, out=to_update)
        np.multiply(to_proposal - to_recalled, recalled, out=to_reset)
        input_slopes += to_gates @ embedded[step]
        np.matmul(to_gates.T, layers.from_input[:, :-1], out=to_embedded[step])
        to_proposal[:] = to_recalled
        state_slopes += to_gates @ before.T
        carried = (retained + layers.from_state.T @ to_gates) * continues[step]

    per_gate = input_slopes.reshape(3, layers.hidden, -1).mT
    slopes.input_weights[:], slopes.gate_biases[:] = per_gate[:, :-1], per_gate[:, -1:]
    slopes.state_weights[:] = state_slopes.reshape(3, layers.hidden, -1).mT
    cells = inputs.reshape(-1, 1) * layers.hidden + np.arange(layers.hidden)
    np.add.at(slopes.embeddings.ravel(), cells.ravel(), to_embedded.ravel())
    return -float(prediction.log_chances.mean()), slopes, state.T


class _FusedLayers:
    """A network rearranged so that each layer is one matrix product.

    The three gates are stacked, and so are the two softmax layers of each class. Biases are a last
    column, which meets a column of ones in the embeddings and the states.
    """

    def __init__(self, network: Network) -> None:
        self.classes, self.class_size, self.hidden = network.token_weights.shape
        self.embeddings = np.hstack(
            [network.embeddings, np.ones_like(network.embeddings[:, :1])]
        )
        self.from_input = np.hstack(
            [network.input_weights, network.gate_biases]
        ).mT.reshape(3 * self.hidden, -1)
        self.from_state = network.state_weights.mT.reshape(3 * self.hidden, -1)
        to_class = np.tile(
            np.hstack([network.class_weights, network.class_biases]),
            (self.classes, 1, 1),
        )
        self.output = np.hstack(
            [to_class, np.dstack([network.token_weights, network.token_biases])]
        )
        # The logistic function is (tanh(x / 2) + 1) / 2, so the weights of the two gates are halved in advance.
        halves = np.repeat(np.float32([0.5, 0.5, 1]), self.hidden)[:, None]
        self._from_input, self._from_state = (
            halves * self.from_input,
            halves * self.from_state,
        )

    def advance(
        self, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The next state, one column per lane, followed by the values that backpropagation needs."""
        hidden = self.hidden
        drive = np.dot(self._from_input, embedded.T)
        recurrent = np.dot(self._from_state, state)
        gates = drive[:-hidden]
        proposal = drive[-hidden:]
        recalled = recurrent[-hidden:]
        gates += recurrent[:-hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:hidden], gates[hidden:]
        recalled *= reset
        proposal += recalled
        change = np.tanh(proposal, out=proposal) - state
        change *= update
        return state + change, update, reset, proposal, recalled, change


class _Prediction:
    """Both softmax layers for some states and their next tokens, taken in ``order`` of the tokens' classes."""

    def __init__(
        self, layers: _FusedLayers, states: np.ndarray, targets: np.ndarray
    ) -> None:
        count = len(targets)
        classes = targets // layers.class_size
        self.layers = layers
        self.order = np.argsort(classes.astype(np.int16), kind="stable")
        self.states, classes = states.take(self.order, axis=0), classes[self.order]
        bounds = np.searchsorted(classes, np.arange(layers.classes + 1)).tolist()
        self.groups = [
            (group, slice(low, high))
            for group, (low, high) in enumerate(pairwise(bounds))
            if low < high
        ]

        self.odds = np.empty((layers.classes + layers.class_size, count), states.dtype)
        for group, members in self.groups:
            np.matmul(
                layers.output[group], self.states[members].T, out=self.odds[:, members]
            )
        answers = classes, targets[self.order] - classes * layers.class_size
        self.log_chances = np.zeros(count)
        self.softmaxes = []
        for logits, answer in zip(
            np.split(self.odds, [layers.classes]), answers, strict=True
        ):
            cells = answer * count + np.arange(count)
            logits -= logits.max(axis=0)
            self.log_chances += logits.take(cells)
            totals = np.exp(logits, out=logits).sum(axis=0)
            self.log_chances -= np.log(totals)
            self.softmaxes.append((logits, totals, cells))

    def backward(self, slopes: Network) -> np.ndarray:
        """Fill in the output layers' gradients of the mean loss, and return that of the states."""
        count, layers = len(self.order), self.layers
        for odds, totals, cells in self.softmaxes:
            odds *= 1 / (totals * count)
            odds.ravel()[cells] -= 1 / count
        to_output = np.zeros_like(layers.output)
        to_states = np.empty((count, layers.hidden), self.states.dtype)
        for group, members in self.groups:
            errors = self.odds[:, members]
            np.matmul(errors, self.states[members], out=to_output[group])
            np.matmul(errors.T, layers.output[group, :, :-1], out=to_states[members])
        to_class = to_output[:, : layers.classes].sum(axis=0)
        to_token = to_output[:, layers.classes :]
        slopes.class_weights[:], slopes.class_biases[:] = (
            to_class[:, :-1],
            to_class[:, -1:],
        )
        slopes.token_weights[:], slopes.token_biases[:] = (
            to_token[..., :-1],
            to_token[..., -1:],
        )
        places = np.empty_like(self.order)
        places[self.order] = np.arange(count)
        return to_states.take(places, axis=0)
