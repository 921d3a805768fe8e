"""A bidirectional LSTM over characters with a CRF on top, in numpy.

All windows of a batch advance together, one character per step.  Parameters are
plain arrays in a dict, so a trained tagger travels to tasks like any other value.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]
# Character classes: a to z, one for all digits, each ASCII sign, other letters, everything else.
SIGNS = " .,@+-_()%:;/#'\"\n"
CLASSES = 26 + 1 + len(SIGNS) + 2
_TABLE = np.full(0x250, CLASSES - 1, np.int64)
_TABLE[0xC0:] = CLASSES - 2
_TABLE[48:58] = 26
for _i in range(26):
    _TABLE[[65 + _i, 97 + _i]] = _i
for _i, _sign in enumerate(SIGNS):
    _TABLE[ord(_sign)] = 27 + _i


def encode(text: str) -> np.ndarray:
    """The class of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(points, len(_TABLE) - 1)]


def new(labels: int, hidden: int = 16, seed: int = 5) -> Parameters:
    random = np.random.default_rng(seed)
    p = {"out": random.normal(0, 0.2, (2 * hidden, labels)), "bias": np.zeros(labels), "step": np.zeros((labels, labels))}
    for way in ("f", "b"):
        p["in" + way] = random.normal(0, 0.3, (CLASSES, 4 * hidden))
        p["re" + way] = random.normal(0, 0.2, (hidden, 4 * hidden))
        p["in" + way][:, hidden:2 * hidden] += 1.0  # remember, to begin with
    return {k: v.astype(np.float32) for k, v in p.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(p: Parameters, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States for ``codes`` (time, batch); ``keep`` collects what the gradient needs."""
    w, h = p["re" + way], len(p["re" + way])
    state = cell = np.zeros((codes.shape[1], h), np.float32)
    states = np.empty((*codes.shape, h), np.float32)
    for t, code in enumerate(codes):
        gates = p["in" + way][code] + state @ w
        gates[:, :3 * h] = _sigmoid(gates[:, :3 * h])
        gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
        before, previous = cell, state
        cell = gates[:, h:2 * h] * cell + gates[:, :h] * gates[:, 3 * h:]
        squashed = np.tanh(cell)
        state = states[t] = gates[:, 2 * h:3 * h] * squashed
        if keep is not None:
            keep.append((code, gates, before, previous, squashed))
    return states


def _lstm_gradient(p: Parameters, way: str, kept: list, wanted: np.ndarray, g: Parameters) -> None:
    w, h = p["re" + way], len(p["re" + way])
    d_state = d_cell = np.zeros_like(wanted[0])
    for t in range(len(kept) - 1, -1, -1):
        code, gates, before, previous, squashed = kept[t]
        i, f, o, new_value = (gates[:, k * h:(k + 1) * h] for k in range(4))
        d_state = d_state + wanted[t]
        d_cell = d_cell + d_state * o * (1 - squashed ** 2)
        d = np.concatenate([d_cell * new_value * i * (1 - i), d_cell * before * f * (1 - f),
                            d_state * squashed * o * (1 - o), d_cell * i * (1 - new_value ** 2)], axis=1)
        np.add.at(g["in" + way], code, d)
        g["re" + way] += previous.T @ d
        d_state, d_cell = d @ w.T, d_cell * f


def emissions(p: Parameters, codes: np.ndarray) -> np.ndarray:
    """Label scores (time, batch, labels) of windows ``codes`` (batch, time)."""
    codes = codes.T
    both = np.concatenate([_lstm(p, "f", codes), _lstm(p, "b", codes[::-1])[::-1]], axis=2)
    return both @ p["out"] + p["bias"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(p: Parameters, codes: np.ndarray, labels: np.ndarray) -> Parameters:
    """Of the CRF's negative log likelihood, mean over the batch."""
    codes, labels = codes.T, labels.T
    length, batch = codes.shape
    kept_f, kept_b = [], []
    both = np.concatenate([_lstm(p, "f", codes, kept_f), _lstm(p, "b", codes[::-1], kept_b)[::-1]], axis=2)
    score, step = both @ p["out"] + p["bias"], p["step"]
    ahead, behind = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, length):
        ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(step + (score[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    d = np.exp(ahead + behind - total[:, None])
    np.put_along_axis(d, labels[..., None], np.take_along_axis(d, labels[..., None], 2) - 1, 2)
    for t in range(1, length):
        pair = ahead[t - 1][:, :, None] + step + (score[t] + behind[t])[:, None, :] - total[:, None, None]
        g["step"] += np.exp(pair).sum(axis=0)
    np.add.at(g["step"], (labels[:-1], labels[1:]), -1)
    g["bias"], g["out"] = d.sum(axis=(0, 1)), np.tensordot(both, d, ((0, 1), (0, 1)))
    back = d @ p["out"].T
    half = back.shape[2] // 2
    _lstm_gradient(p, "f", kept_f, back[..., :half], g)
    _lstm_gradient(p, "b", kept_b, back[::-1, :, half:], g)
    return {k: v / batch for k, v in g.items()}


def train(codes: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int = 12, batch: int = 128, rate: float = 0.02,
          seed: int = 5) -> Parameters:
    """Fits a tagger to windows of classes and labels (both: windows, time) with Adam."""
    p, random, n = new(n_labels, seed=seed), np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    for epoch in range(epochs):
        order = random.permutation(len(codes))
        for at in range(0, len(order), batch):
            n += 1
            for k, g in _gradient(p, codes[order[at:at + batch]], labels[order[at:at + batch]]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                move = mean[k] / (1 - 0.9 ** n) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)
                p[k] -= np.float32(rate / (1 + 0.3 * epoch)) * move.astype(np.float32)
    return p


def decode(p: Parameters, scores: np.ndarray) -> np.ndarray:
    """The best label path for each sequence of ``scores`` (time, batch, labels), as (batch, time)."""
    best, came = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + p["step"]
        came[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[t]
    path = np.empty(scores.shape[:2], np.int64)
    path[-1] = best.argmax(axis=1)
    rows = np.arange(scores.shape[1])
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t][rows, path[t]]
    return path.T
