"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The input is a stream of token *ids* with ``END_TOKEN_ID`` after each document, and the hidden state is reset to zero
at the start of each document. Every id has an embedding. The output layer predicts a class and then a *symbol* in that
class: either a frequent word or a *spelling*, a bucket shared by rare words with a common prefix. Segments of the
stream, called *lanes*, are processed in parallel as a batch. Arrays have shape (units, lanes) so that each gate is
contiguous in memory.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marginbook.llm.kernels.texts import sizes_to_offsets

END_TOKEN_ID = 0

# With fewer lanes, Python overhead dominates each step; with more, the arrays no longer fit in the CPU cache.
_NUM_LANES = 512
_MIN_UPDATES = 128
_SCORED_AT_ONCE = 8192

# Hidden states lie in [-1, 1], so this bound on the summed absolute weights of a logit keeps exp() from overflowing.
_LOGIT_RANGE = 64
_MIN_PROBABILITY = 1e-12

# Adam's beta1, beta2 and epsilon, and the learning rate of the embeddings relative to the dense weights.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_LEAST_SPREAD = 0.1
_EMBEDDING_LR_MULTIPLIER = 5


@dataclass(frozen=True)
class NetworkConfig:
    """The dimensions of the network.

    Attributes:
        hidden: The hidden state size.
        embedding: The embedding dimension.
        words: The number of words with their own id and output symbol, including the end token.
        spellings: The number of additional output symbols, shared by all other words.
        hashed: The number of hash buckets per spelling, each with its own id and embedding.
        classes: The maximum number of softmax classes that the symbols are grouped into.
        window: The number of time steps in truncated backpropagation.
    """

    hidden: int = 24
    embedding: int = 16
    words: int = 8192
    spellings: int = 256
    hashed: int = 96
    classes: int = 48
    window: int = 16

    @property
    def symbols(self) -> int:
        """The output vocabulary size."""
        return self.words + self.spellings

    @property
    def ids(self) -> int:
        """The input vocabulary size. Word ids come first, followed by the hash buckets of each spelling."""
        return self.words + self.spellings * self.hashed

    @property
    def bound(self) -> float:
        """The maximum absolute value of a weight, used for clipping."""
        return min(_LOGIT_RANGE / (self.hidden + 1), 4)


class Gradient(NamedTuple):
    """The gradient of the summed loss with respect to the ``dense`` weights and the ``embeddings`` of input ``ids``."""

    dense: np.ndarray
    ids: np.ndarray
    embeddings: np.ndarray


class GruNetwork:
    """The GRU model. Logits are offset by the log of the symbol frequencies, so it starts as a unigram model.

    Each class covers an equal share of the summed square roots of the frequencies, which minimizes the cost of the two
    softmaxes.
    """

    def __init__(
        self,
        shape: NetworkConfig,
        frequencies: np.ndarray,
        weights: np.ndarray | None = None,
    ):
        self.shape, self.shares = shape, frequencies
        order = np.argsort(-frequencies, kind="stable")
        sorted_probs = frequencies[order] + _MIN_PROBABILITY
        cumulative_mass = (np.cumsum(sorted_probs**0.5) - sorted_probs**0.5) / (
            sorted_probs**0.5
        ).sum()
        self._class_of = np.unique(
            (cumulative_mass * shape.classes).astype(int), return_inverse=True
        )[1].astype(np.uint16)
        self._borders = sizes_to_offsets(np.bincount(self._class_of))
        self._rank_of = np.repeat(
            np.argsort(order), [1] * shape.words + [shape.hashed] * shape.spellings
        )
        class_probs = np.bincount(self._class_of, sorted_probs)
        self._priors = np.log(
            np.append(class_probs, sorted_probs / class_probs[self._class_of])
        ).astype(np.float32)

        gate_units = 3 * shape.hidden
        self._layout = [
            (gate_units, shape.embedding),
            (gate_units, 1),
            (gate_units, shape.hidden),
        ]
        self._layout += [(len(self._priors), shape.hidden + 1)]
        self.dense_size = int(np.prod(self._layout, axis=1).sum())
        self.weights = (
            self._initial_weights() if weights is None else weights.astype(np.float32)
        )

    @property
    def embeddings(self) -> np.ndarray:
        """A view of the embedding matrix, one row per id, which is stored after the dense weights."""
        return self.weights[self.dense_size :].reshape(self.shape.ids, -1)

    def parts(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views of the input weights, gate biases, recurrent weights and output weights.

        The output matrix has one row per class, then one per symbol in descending frequency. Its last column holds the
        biases.
        """
        ends = np.cumsum(np.prod(self._layout, axis=1))
        return [
            part.reshape(size)
            for part, size in zip(np.split(flat_params, ends), self._layout)
        ]

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """Return each document's natural-log probability, carrying the hidden state across its windows."""
        documents = np.split(stream, np.flatnonzero(stream == END_TOKEN_ID)[:-1] + 1)
        sizes = np.array([len(document) for document in documents])
        lanes, starts = _assign_lanes(
            sizes, min(_NUM_LANES, (len(stream) - 1) // sizes.max() + 1)
        )
        batch = np.full(
            (lanes.max() + 1, (starts + sizes).max() + 1), END_TOKEN_ID, stream.dtype
        )
        for document, lane, start in zip(documents, lanes, starts):
            batch[lane, start + 1 : start + 1 + len(document)] = document

        log_probs = np.empty(batch.shape, np.float32)
        state = self.zero_state(len(batch))
        for start, window in iter_bptt_windows(batch, _SCORED_AT_ONCE // len(batch)):
            states, state = self._recur(
                self.embeddings[window[:-1]], window[:-1], state
            )
            window_log_probs = self._predict(states, window[1:].ravel())[0]
            log_probs[:, start : start + len(window) - 1] = window_log_probs.reshape(
                -1, len(batch)
            ).T
        spans = zip(lanes, starts, starts + sizes)
        return np.array(
            [
                log_probs[lane, start:end].sum(dtype=np.float64)
                for lane, start, end in spans
            ]
        )

    def gradient(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[Gradient, np.ndarray]:
        """Return the gradient of the next-token loss over a (time, lane) window of ids, and the final hidden state."""
        hidden = self.shape.hidden
        inputs = window[:-1]
        cache = []
        d_dense = np.zeros(self.dense_size, np.float32)
        embedded = self.embeddings.take(inputs, axis=0)
        (w_input, _, w_recurrent, _), (d_input, d_bias, d_recurrent, d_output) = map(
            self.parts, (self.weights, d_dense)
        )
        states, last_state = self._recur(embedded, inputs, state, cache)
        d_states = self._predict(states, window[1:].ravel(), d_output)[1].reshape(
            *inputs.shape, -1
        )

        d_embedded = np.empty((self.shape.embedding, *inputs.shape), np.float32)
        d_state = np.zeros_like(state)
        for t, (prev_state, gates, candidate_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[t, :, :hidden].T
            d_carry = d_state * gates[:hidden]
            d_candidate = (d_state - d_carry) * (1 - candidate * candidate)
            d_gates = np.vstack(
                [
                    d_state * (prev_state - candidate),
                    d_candidate * candidate_proj,
                    d_candidate * gates[hidden:],
                ]
            )
            d_gates[: 2 * hidden] *= gates * (1 - gates)
            d_recurrent += d_gates @ prev_state.T
            d_state = (d_carry + w_recurrent.T @ d_gates) * _continuation_mask(
                inputs[t]
            )
            d_gates[2 * hidden :] = d_candidate
            d_input += d_gates @ embedded[t]
            d_bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[:, t] = w_input.T @ d_gates
        ids, inverse = np.unique(inputs.ravel(), return_inverse=True)
        d_embeddings = np.stack(
            [np.bincount(inverse, component.ravel()) for component in d_embedded],
            1,
            dtype=np.float32,
        )
        return Gradient(d_dense, ids, d_embeddings), last_state

    def zero_state(self, num_lanes: int) -> np.ndarray:
        """Return the initial, all-zero hidden state."""
        return np.zeros((self.shape.hidden, num_lanes), np.float32)

    def _recur(
        self,
        embedded: np.ndarray,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return one state row per input, with a trailing 1 for the bias, and the final state.

        If given, ``cache`` collects the activations needed for the backward pass.
        """
        hidden, (w_input, bias, w_recurrent, _) = self.shape.hidden, self.parts(
            self.weights
        )
        states = np.ones((*inputs.shape, hidden + 1), np.float32)
        for t, mask in enumerate(_continuation_mask(inputs)):
            prev_state = state * mask
            hidden_proj = w_recurrent @ prev_state
            input_proj = w_input @ embedded[t].T + bias
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (hidden_proj[: 2 * hidden] + input_proj[: 2 * hidden])
            )
            candidate_proj = hidden_proj[2 * hidden :]
            candidate = np.tanh(
                input_proj[2 * hidden :] + gates[hidden:] * candidate_proj
            )
            state = candidate + gates[:hidden] * (prev_state - candidate)
            states[t, :, :hidden] = state.T
            if cache is not None:
                cache.append((prev_state, gates, candidate_proj, candidate))
        return states.reshape(-1, hidden + 1), state

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        d_output: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target's symbol.

        If ``d_output`` is given, fill it with the output weight gradients and also return the state gradients.
        """
        w_output = self.parts(self.weights)[-1].copy()
        w_output[:, -1] += self._priors
        order, softmax_groups = self._choices(targets)
        states = states.take(order, axis=0)
        positions = np.arange(len(order))
        log_probs = np.zeros(len(order), np.float32)
        d_states = np.zeros(states.shape, np.float32)
        for units, tokens, labels in softmax_groups:
            logits = w_output[units] @ states[tokens].T
            target_idx = labels * len(labels) + positions[: len(labels)]
            target_logits = logits.take(target_idx)
            exp_logits = np.exp(logits, out=logits)
            normalizers = exp_logits.sum(axis=0)
            log_probs[tokens] += target_logits - np.log(normalizers)
            if d_output is not None:
                # After this, the logit gradient is exp_logits / normalizers. Dividing the smaller matrices is cheaper.
                exp_logits.ravel()[target_idx] -= normalizers
                d_output[units] = exp_logits @ (states[tokens] / normalizers[:, None])
                d_states[tokens] += (
                    exp_logits.T @ w_output[units] / normalizers[:, None]
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = positions
        return log_probs[inverse_order], (
            None if d_output is None else d_states.take(inverse_order, axis=0)
        )

    def _choices(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[slice, slice, np.ndarray]]]:
        """Return the order that sorts the targets by class, and each softmax's unit slice, target slice and labels."""
        ranks = self._rank_of[targets]
        num_classes = len(self._borders) - 1
        order = np.argsort(self._class_of[ranks], kind="stable")
        classes = self._class_of[ranks[order]].astype(np.intp)
        labels = ranks[order] - self._borders[classes]
        unit_offsets = (num_classes + self._borders).tolist()
        token_offsets = sizes_to_offsets(
            np.bincount(classes, minlength=num_classes)
        ).tolist()
        softmax_groups = [(slice(num_classes), slice(None), classes)]
        for class_id in range(num_classes):
            if token_offsets[class_id] < token_offsets[class_id + 1]:
                tokens = slice(token_offsets[class_id], token_offsets[class_id + 1])
                softmax_groups.append(
                    (
                        slice(unit_offsets[class_id], unit_offsets[class_id + 1]),
                        tokens,
                        labels[tokens],
                    )
                )
        return order, softmax_groups

    def _initial_weights(self) -> np.ndarray:
        shape, rng = self.shape, np.random.default_rng(0)
        weights = np.append(
            np.zeros(self.dense_size), rng.normal(0, 0.1, shape.ids * shape.embedding)
        )
        w_input, bias, w_recurrent, _ = self.parts(weights)
        w_input += rng.normal(0, 2 / shape.embedding**0.5, w_input.shape)
        w_recurrent += rng.normal(0, 0.5 / shape.hidden**0.5, w_recurrent.shape)
        # Initialize the update gate biases so that memory timescales range from one word to a few tens of words.
        bias[: shape.hidden, 0] = np.linspace(-1, 3, shape.hidden)
        return weights.astype(np.float32)


class Trainer:
    """Trains a copy of a network with truncated backpropagation through time (BPTT).

    Dense weights use Adam (Kingma and Ba, 2015). Embeddings use sparse AdaGrad (Duchi, Hazan and Singer, 2011): only
    ids in the current window are updated, so the cost of a step does not depend on the vocabulary size.
    """

    def __init__(self, network: GruNetwork, learning_rate: float):
        self.network = GruNetwork(network.shape, network.shares, network.weights)
        self._rate = learning_rate
        self._mean, self._square = np.zeros((2, network.dense_size), np.float32)
        self._id_squares = np.zeros((network.shape.ids, 1), np.float32)
        self._updates = 0

    def learn(self, stream: np.ndarray) -> None:
        """Train for one pass over the stream, reshaped into lanes. The last lane is padded from the stream's start."""
        network = self.network
        num_lanes = int(
            np.clip(len(stream) // (network.shape.window * _MIN_UPDATES), 1, _NUM_LANES)
        )
        targets = np.resize(stream, (num_lanes, -(-len(stream) // num_lanes)))
        batch = np.insert(targets, 0, np.append(END_TOKEN_ID, targets[:-1, -1]), axis=1)
        state = network.zero_state(num_lanes)
        for _, window in iter_bptt_windows(batch, network.shape.window):
            gradient, state = network.gradient(window, state)
            self._move_dense(gradient.dense)
            self._move_embeddings(gradient.ids, gradient.embeddings)

    def _move_dense(self, grad: np.ndarray) -> None:
        weights = self.network.weights[: len(grad)]
        bound = self.network.shape.bound
        self._updates += 1
        self._mean += (1 - _MEAN_DECAY) * (grad - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (grad * grad - self._square)
        denom = (
            np.sqrt(self._square / (1 - _SQUARE_DECAY**self._updates)) + _LEAST_SPREAD
        )
        step_size = self._rate / (1 - _MEAN_DECAY**self._updates)
        np.clip(weights - step_size * self._mean / denom, -bound, bound, out=weights)

    def _move_embeddings(self, ids: np.ndarray, grads: np.ndarray) -> None:
        embeddings = self.network.embeddings
        bound = self.network.shape.bound
        self._id_squares[ids] = sum_squares = self._id_squares[ids] + (
            grads * grads
        ).mean(axis=1, keepdims=True)
        step_sizes = (
            self._rate
            * _EMBEDDING_LR_MULTIPLIER
            / (np.sqrt(sum_squares) + _LEAST_SPREAD)
        )
        embeddings[ids] = np.clip(
            embeddings.take(ids, axis=0) - step_sizes * grads, -bound, bound
        )


def iter_bptt_windows(
    batch: np.ndarray, num_steps: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and (time, lane) ids of each window of a (lane, time) batch, overlapping by one step."""
    for start in range(0, batch.shape[1] - 1, num_steps):
        yield start, batch[:, start : start + num_steps + 1].T.astype(
            np.intp, order="C"
        )


def _continuation_mask(ids: np.ndarray) -> np.ndarray:
    return (ids != END_TOKEN_ID).astype(np.float32)


def _assign_lanes(sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign documents, longest first, to the shortest lane. Return each document's lane and start offset."""
    lane_heap = [(0, lane) for lane in range(count)]
    lanes, starts = np.zeros((2, len(sizes)), np.int64)
    for doc_idx in np.argsort(-sizes, kind="stable"):
        starts[doc_idx], lanes[doc_idx] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(sizes[doc_idx]), lane))
    return lanes, starts
