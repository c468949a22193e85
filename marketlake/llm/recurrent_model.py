"""A gated recurrent network over word numbers, with an output softmax factored by class, in numpy.

Word ``k`` is member ``k % MEMBERS`` of class ``k // MEMBERS``; the number ``WORDS`` stands for every
other word, a class of its own. The probability of a word is that of its class times that of the
member within the class, so a prediction costs two small softmaxes instead of one large one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

CLASSES, MEMBERS, HIDDEN = 64, 64, 24
WORDS = CLASSES * MEMBERS
OTHER, START = WORDS, WORDS + 1
#: Steps after which gradients are cut; the state is carried on.
WINDOW = 16
#: Words predicted together when scoring.
BLOCK = 8192

Weights = dict[str, np.ndarray]


def first_weights(counts: Sequence[float], other: float, seed: int = 1) -> Weights:
    """Weights that predict every word by its share of all words; ``counts`` belong to the first words."""
    rng = np.random.default_rng(seed)
    shares = np.zeros(WORDS)
    shares[: len(counts)] = counts
    shares = shares.reshape(CLASSES, MEMBERS)
    log = lambda x: np.log(np.maximum(x, 1e-9))
    small = lambda *shape: rng.normal(0, 0.1, shape)
    word = small(CLASSES, HIDDEN + 1, MEMBERS) * 0.1
    word[:, -1] = log(shares) - log(shares.sum(1, keepdims=True))
    group = small(HIDDEN + 1, CLASSES + 1) * 0.1
    group[-1] = log(np.append(shares.sum(1), other) / max(shares.sum() + other, 1e-9))
    weights = {"input": small(WORDS + 2, 3 * HIDDEN), "recur": small(HIDDEN, 3 * HIDDEN), "group": group, "word": word}
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _large(layers: np.ndarray) -> np.ndarray:
    """Whether a layer's weights, or those of each layer, are so large that exponentials of its sums could overflow."""
    return np.abs(layers).sum(-2).max(-1) > 80


def _shares(states: np.ndarray, layer: np.ndarray, wanted: np.ndarray, large: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of the wanted output per row, the probabilities of all outputs times a factor, and that factor.

    ``states`` end with a 1, which takes the last row of ``layer`` in. They lie between -1 and 1.
    """
    x = states @ layer
    if large:
        x -= x.max(1, keepdims=True)
    found = x[np.arange(len(x)), wanted]
    np.exp(x, out=x)
    totals = x @ np.ones(x.shape[1], x.dtype)
    return found - np.log(totals), x, totals


def _errors(shares: np.ndarray, totals: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Probabilities of all outputs, less 1 for the wanted one."""
    shares *= (1 / totals)[:, None]
    shares[np.arange(len(shares)), wanted] -= 1
    return shares


class Lanes:
    """Documents side by side: each lane reads its documents one after another, longest lanes first."""

    def __init__(self, docs: Sequence[np.ndarray], width: int):
        lanes = [(0, lane, []) for lane in range(min(width, len(docs)))]
        for doc in sorted(range(len(docs)), key=lambda d: -len(docs[d])):
            size, lane, own = lanes[0]
            own.append(doc)
            heapq.heapreplace(lanes, (size + len(docs[doc]), lane, own))
        lanes.sort(key=lambda x: -x[0])
        self.order = [doc for _, _, own in lanes for doc in own]
        self.sizes = np.array([size for size, _, _ in lanes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.targets, self.inputs, self.begins = _follow([docs[d] for d in self.order])


def _follow(docs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in a row, the word before each, and where documents begin."""
    lengths = np.array([len(d) for d in docs])
    begins = np.cumsum(lengths) - lengths
    targets = np.concatenate(docs)
    inputs = np.append(START, targets[:-1])
    inputs[begins] = START
    return targets, inputs, begins


def _run(by_gate: np.ndarray, recur: np.ndarray, inputs: np.ndarray, state: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States after each step, and the last one; ``keep`` receives what the way back needs.

    Hidden units come first in all arrays, streams last, so that numpy works on long rows.
    ``by_gate`` holds the input weights the same way.
    """
    h, n = state, HIDDEN
    given = by_gate.take(inputs, axis=1, mode="clip")
    begins = inputs == START
    fresh = begins.any(axis=1).tolist()
    # A sigmoid is half a tanh of half its argument, plus a half.
    given[: 2 * n] *= 0.5
    onward = recur.T.copy()
    onward[: 2 * n] *= 0.5
    states = np.empty((n, *inputs.shape), np.float32)
    for t in range(len(inputs)):
        if fresh[t]:
            h = np.where(begins[t], np.float32(0), h)
        a, x = onward @ h, given[:, t]
        gates, inner = a[: 2 * n], a[2 * n :]
        gates += x[: 2 * n]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:n], gates[n:]
        new = reset * inner
        new += x[2 * n :]
        np.tanh(new, out=new)
        change = h - new
        if keep is not None:
            keep.append((h, change, update, reset, new, inner))
        h = change * update
        h += new
        states[:, t] = h
    return states, h


def _by_class(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places whose targets share a class of several words."""
    groups = (targets // MEMBERS).astype(np.uint8)  # few bits are sorted fastest
    order = np.argsort(groups, kind="stable")
    edges = np.append(0, np.cumsum(np.bincount(groups, minlength=CLASSES)[:CLASSES]))
    for group in np.flatnonzero(np.diff(edges)):
        yield group, order[edges[group] : edges[group + 1]]


def log_likelihoods(weights: Weights, docs: Sequence[np.ndarray], width: int = 512) -> np.ndarray:
    """The natural log-probability of each whole document; documents have one word at least.

    The state runs through a document from its first word to its last, window by window.
    """
    if not len(docs):
        return np.zeros(0)
    lanes = Lanes(docs, width)
    states = np.ones((len(lanes.targets), HIDDEN + 1), np.float32)
    state = np.zeros((HIDDEN, len(lanes.sizes)), np.float32)
    by_gate = np.ascontiguousarray(weights["input"].T)
    for at in range(0, int(lanes.sizes[0]), WINDOW):
        active = int((lanes.sizes > at).sum())
        steps = at + np.arange(WINDOW)[:, None]
        exists = steps < lanes.sizes[:active]
        places = lanes.starts[:active] + np.where(exists, steps, 0)
        found, state = _run(by_gate, weights["recur"], lanes.inputs[places], state[:, :active])
        found = np.ascontiguousarray(found.reshape(HIDDEN, -1).T)
        states[places[exists], :-1] = found if exists.all() else found[exists.ravel()]
    logs = np.empty(len(states), np.float32)
    large = _large(weights["group"]), _large(weights["word"])
    # Words of one class stand together, so a block meets few classes.
    order = np.argsort(lanes.targets.astype(np.uint16), kind="stable")
    for at in range(0, len(order), BLOCK):
        own = order[at : at + BLOCK]
        logs[own] = _word_logs(weights, states[own], lanes.targets[own], *large)
    totals = np.empty(len(docs))
    totals[lanes.order] = np.add.reduceat(logs, lanes.begins, dtype=np.float64)
    return totals


def _word_logs(weights: Weights, states: np.ndarray, targets: np.ndarray, large: bool, large_words: np.ndarray) -> np.ndarray:
    found = _shares(states, weights["group"], targets // MEMBERS, large)[0]
    for group, own in _by_class(targets):
        found[own] += _shares(states[own], weights["word"][group], targets[own] % MEMBERS, large_words[group])[0]
    return found


def gradients(weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Loss of one window, its gradients by going back through the window, and the state after it."""
    kept: list = []
    states, after = _run(np.ascontiguousarray(weights["input"].T), weights["recur"], inputs, state.T, kept)
    wanted, n = targets.ravel(), HIDDEN
    flat = np.ones((len(wanted), n + 1), states.dtype)
    flat[:, :-1] = states.reshape(n, -1).T
    grads = {"word": np.zeros_like(weights["word"])}

    groups = wanted // MEMBERS
    logs, *shares = _shares(flat, weights["group"], groups, _large(weights["group"]))
    loss = -float(logs.sum())
    d = _errors(*shares, groups)
    grads["group"] = flat.T @ d
    back = d @ weights["group"][:-1].T
    large = _large(weights["word"])
    for group, own in _by_class(wanted):
        word, members, given = weights["word"][group], wanted[own] % MEMBERS, flat[own]
        logs, *shares = _shares(given, word, members, large[group])
        loss -= float(logs.sum())
        d = _errors(*shares, members)
        grads["word"][group] = given.T @ d
        back[own] += d @ word[:-1].T
    outer = np.ascontiguousarray(back.T).reshape(states.shape)

    # Slopes of the three gates' sums, and of the state before each step; the last gate takes its two sums apart.
    da = np.empty((3 * n, *inputs.shape), np.float32)
    dnews, earlier = np.empty((2, n, *inputs.shape), np.float32)
    dh = np.zeros_like(after)
    begins = inputs == START
    fresh = begins.any(axis=1).tolist()
    for t in range(len(inputs) - 1, -1, -1):
        earlier[:, t], change, update, reset, new, inner = kept[t]
        dh += outer[:, t]
        stay = dh * update
        dh -= stay
        # What a gate passes on is ``x - x * gate``: its own slope without another array.
        new *= new
        new *= dh
        dnew = np.subtract(dh, new, out=dnews[:, t])
        again = np.multiply(dnew, reset, out=da[2 * n :, t])
        change *= dh
        np.multiply(change, update, out=da[:n, t])
        inner *= again
        reset *= inner
        np.subtract(inner, reset, out=da[n : 2 * n, t])
        dh = weights["recur"] @ da[:, t]
        dh += stay
        if fresh[t]:
            dh[:, begins[t]] = 0
    grads["recur"] = earlier.reshape(n, -1) @ da.reshape(3 * n, -1).T
    words, gates = inputs.ravel(), (*da[: 2 * n], *dnews)
    grads["input"] = np.stack([np.bincount(words, gate.ravel(), WORDS + 2) for gate in gates], axis=1).astype(np.float32)
    return loss, grads, after.T


class Learner:
    """Learns from documents, some at a time, by truncated backpropagation and Adam steps."""

    def __init__(self, weights: Weights, rate: float = 0.02, width: int = 1024):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.rate, self.width, self.steps = rate, width, 0
        self._means = {k: np.zeros_like(v) for k, v in weights.items()}
        self._squares = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, docs: Sequence[np.ndarray]) -> None:
        """One pass over every word of ``docs``.

        The documents follow each other in equal streams, so every step is full; the last stream is
        filled up from the beginning. Few words make narrow streams, for the sake of more steps.
        """
        targets, inputs, _ = _follow(docs)
        width = max(1, min(self.width, len(targets) // (64 * WINDOW)))
        length = -(-len(targets) // width)
        given, wanted = (np.resize(x, (width, length)).T for x in (inputs, targets))
        state = np.zeros((width, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            _, grads, state = gradients(self.weights, given[at : at + WINDOW], wanted[at : at + WINDOW], state)
            self._step(grads, wanted[at : at + WINDOW].size)

    def _step(self, grads: Weights, words: int) -> None:
        self.steps += 1
        pace = float(self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
        for k, g in grads.items():
            mean, square = self._means[k], self._squares[k]
            g *= 0.1 / words
            mean *= 0.9
            mean += g
            # The share of the newest square is 0.01, as ``g`` is already a tenth.
            g *= g
            square *= 0.99
            square += g
            np.sqrt(square, out=g)
            g += 1e-6
            np.divide(mean, g, out=g)
            g *= pace
            self.weights[k] -= g


def train(weights: Weights, docs: Sequence[np.ndarray], rate: float = 0.02, width: int = 1024) -> Weights:
    """The weights after one pass over ``docs``, from ``weights`` on."""
    learner = Learner(weights, rate, width)
    if len(docs):
        learner.learn(docs)
    return learner.weights
