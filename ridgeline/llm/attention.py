"""A small causal self-attention model over subword ids, in numpy.

One attention layer with a residual path: the id and place of each of the last
``context`` tokens are embedded, the layer mixes them under a causal mask, and a
softmax gives the next id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class AttentionModel:
    """Parameters by name, the number of ids and the context length.  Id ``size`` marks a text's begin."""

    parameters: dict[str, np.ndarray]
    size: int
    context: int

    def packed(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.ravel() for v in self.parameters.values()])

    def unpacked(self, values: np.ndarray) -> AttentionModel:
        """The model of this shape with the parameters in ``values``."""
        cuts = np.cumsum([v.size for v in self.parameters.values()])[:-1]
        parts = zip(self.parameters.items(), np.split(values.astype(np.float32, copy=False), cuts), strict=True)
        return AttentionModel({k: part.reshape(v.shape) for (k, v), part in parts}, self.size, self.context)

    @classmethod
    def new(cls, size: int, context: int, width: int = 16, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"ids": (size + 1, width), "places": (context, width), "query": (width, width), "key": (width, width),
                  "value": (width, width), "out": (width, size), "bias": (size,)}
        return cls({k: rng.normal(0, 0.0 if k == "bias" else 0.3 / np.sqrt(s[0] if k in ("query", "key", "value", "out") else 1), s).astype(np.float32)
                    for k, s in shapes.items()}, size, context)

    def hidden(self, ids: np.ndarray, first: int = 0) -> tuple:
        """The layer's result at places ``first`` and later of windows of ids; with what the gradient needs."""
        p = self.parameters
        x = p["ids"][ids] + p["places"][:ids.shape[1]]
        query, key, value = x[:, first:] @ p["query"], x @ p["key"], x @ p["value"]
        scores = query @ key.transpose(0, 2, 1) / np.float32(np.sqrt(x.shape[2]))
        scores += np.where(np.arange(ids.shape[1]) > np.arange(first, ids.shape[1])[:, None], np.float32(-1e9), np.float32(0))
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores @ value + x[:, first:], x, query, key, value, scores

    def _logits(self, hidden: np.ndarray) -> np.ndarray:
        """Logits of all ids after each hidden state, shifted by row only where their powers could leave the range of a float."""
        p = self.parameters
        logits = np.column_stack([hidden, np.ones(len(hidden), hidden.dtype)]) @ np.vstack([p["out"], p["bias"]])
        length = lambda m, axis: np.sqrt((m * m).sum(axis=axis).max(initial=0))
        if not length(hidden, 1) * length(p["out"], 0) + np.abs(p["bias"]).max() < 80:
            logits -= logits.max(axis=1, keepdims=True)
        return logits

    def log_probabilities(self, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target id after a hidden state."""
        logits = self._logits(hidden)
        chosen = logits[np.arange(len(target)), target]
        np.exp(logits, out=logits)
        return chosen - np.log(logits.sum(axis=1))

    def gradient(self, ids: np.ndarray, target: np.ndarray, valid: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the valid places and its gradient."""
        p = self.parameters
        h, x, query, key, value, attention = self.hidden(ids)
        rows = np.flatnonzero(valid)
        total = max(len(rows), 1)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        used, wanted = flat(h)[rows], target.ravel()[rows]
        powers = self._logits(used)
        chosen = powers[np.arange(len(rows)), wanted]
        np.exp(powers, out=powers)
        sums = powers.sum(axis=1)
        loss = float((np.log(sums) - chosen).sum()) / total
        # The gradient of a logit is its probability, less one for the target; weights stand in for normalised rows.
        powers[np.arange(len(rows)), wanted] -= sums
        weights = (1 / (sums * total))[:, None].astype(h.dtype)
        outer = np.column_stack([used * weights, weights]).T @ powers
        g = {"out": outer[:-1], "bias": outer[-1]}
        back = np.zeros_like(h)
        flat(back)[rows] = (powers @ p["out"].T) * weights
        to_value = attention.transpose(0, 2, 1) @ back
        to_attention = back @ value.transpose(0, 2, 1)
        to_scores = attention * (to_attention - (to_attention * attention).sum(axis=2, keepdims=True)) / np.float32(np.sqrt(x.shape[2]))
        to_query, to_key = to_scores @ key, to_scores.transpose(0, 2, 1) @ query
        g |= {"query": flat(x).T @ flat(to_query), "key": flat(x).T @ flat(to_key), "value": flat(x).T @ flat(to_value)}
        to_x = back + to_query @ p["query"].T + to_key @ p["key"].T + to_value @ p["value"].T
        g["places"] = np.zeros_like(p["places"])
        g["places"][:ids.shape[1]] = to_x.sum(axis=0)
        width = x.shape[2]
        cells = ids.reshape(-1, 1) * width + np.arange(width)
        g["ids"] = np.bincount(cells.ravel(), to_x.ravel(), p["ids"].size).reshape(-1, width).astype(x.dtype)
        return loss, g


class Trainer:
    """Fits a copy of a model to windows, a few at a time, with Adam."""

    def __init__(self, model: AttentionModel, rate: float, seed: int = 11):
        self._values = model.packed()
        self.model = model.unpacked(self._values)  # its parameters are views of the values
        self.rate, self.step, self.seen = rate, 0, 0
        self._rng = np.random.default_rng(seed)
        self._moment, self._spread = np.zeros_like(self._values), np.zeros_like(self._values)

    def learn(self, windows: np.ndarray, batch: int = 32) -> None:
        """Go once through rows of ``context + 1`` ids (-1 pads the end), in random order."""
        order = self._rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            some = windows[order[i:i + batch]]
            _, gradient = self.model.gradient(np.maximum(some[:, :-1], 0), np.maximum(some[:, 1:], 0), some[:, 1:] >= 0)
            change = np.concatenate([gradient[k].ravel() for k in self.model.parameters])
            self.step += 1
            self._moment += 0.1 * (change - self._moment)
            self._spread += 0.01 * (change * change - self._spread)
            pace = self.rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step)
            self._values -= np.float32(pace) * self._moment / (np.sqrt(self._spread) + np.float32(1e-8))
        self.seen += len(windows)


def text_windows(ids: np.ndarray, bounds: np.ndarray, begin: int, context: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows of ``context + 1`` ids, and say where each window's new ids start.

    A text's ids are preceded by ``begin``.  Windows advance by ``stride``, so
    an id that is new in its window has at least ``context - stride`` ids
    before it, but for those near a text's begin.  -1 pads the end.
    """
    sizes = np.diff(bounds)
    full = np.insert(ids, bounds[:-1], begin)
    starts = bounds[:-1] + np.arange(len(sizes))
    windows = 1 + np.maximum(-(-(sizes - context) // stride), 0)
    windows[sizes == 0] = 0
    row = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    cells = (number * stride)[:, None] + np.arange(context + 1)
    inside = cells <= sizes[row][:, None]
    out = np.where(inside, full[np.minimum(starts[row][:, None] + cells, max(len(full) - 1, 0))], -1) if len(row) else np.zeros((0, context + 1), np.int64)
    return out, np.where(number > 0, context - stride, 0)
