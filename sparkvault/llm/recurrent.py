"""A gated recurrent network over word classes, trained and run in numpy.

The network reads one class per token and gives the probabilities of the next token's
class. Together with each word's share of its class, that is a language model with a
class-factored output.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
SPAN = 24        # steps that gradients flow back through
STREAMS = 96
UPDATES = 700
MOST_STREAMS = 256   # when all tokens are read once
LEAST_UPDATES = 64
RATE = 0.01


class GatedNetwork:
    """Gated recurrent units: update gate z, reset gate r, candidate state c."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.hidden, self.classes = hidden, classes
        self.weights = {"in": start(classes, 3 * hidden), "gates": start(hidden, 2 * hidden),
                        "state": start(hidden, hidden), "out": start(hidden, classes),
                        "bias": np.zeros(classes, np.float32)}

    def step(self, h: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one class per row."""
        w, n = self.weights, self.hidden
        x = w["in"][read]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, : 2 * n] + h @ w["gates"]))
        z, r = gates[:, :n], gates[:, n:]
        c = np.tanh(x[:, 2 * n:] + (r * h) @ w["state"])
        return h + z * (c - h), (h, read, z, r, c)

    def log_shares(self, h: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of the next class."""
        out = h @ self.weights["out"] + self.weights["bias"]
        out -= out.max(axis=1, keepdims=True)
        return out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def _of_targets(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log_shares of one class per row."""
        w = self.weights
        out = h @ w["out"] + w["bias"]
        if np.abs(w["out"]).sum(axis=0).max() + np.abs(w["bias"]).max() > 80:  # exp() could overflow
            out -= out.max(axis=1, keepdims=True)
        own = out[np.arange(len(targets)), targets]
        return own - np.log(np.exp(out, out=out) @ np.ones(self.classes, np.float32))

    def _gradients(self, h: np.ndarray, span: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean code length of span[1:] (steps x streams), and the last state."""
        w, n = self.weights, self.hidden
        past, errors = [], []
        for read, target in zip(span[:-1], span[1:], strict=True):
            h, kept = self.step(h, read)
            error = np.exp(self.log_shares(h))
            error[np.arange(len(target)), target] -= 1
            past.append((*kept, h))
            errors.append(error / span[1:].size)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        back = np.zeros_like(h)
        for (before, read, z, r, c, after), error in zip(reversed(past), reversed(errors), strict=True):
            grad["out"] += after.T @ error
            grad["bias"] += error.sum(axis=0)
            back = back + error @ w["out"].T
            dc = back * z * (1 - c * c)
            dz = back * (c - before) * z * (1 - z)
            through = dc @ w["state"].T
            dr = through * before * r * (1 - r)
            gates = np.concatenate([dz, dr], axis=1)
            grad["state"] += (r * before).T @ dc
            grad["gates"] += before.T @ gates
            order = np.argsort(read, kind="stable")
            sorted_read = read[order]
            starts = np.flatnonzero(np.diff(sorted_read, prepend=-1))
            grad["in"][sorted_read[starts]] += np.add.reduceat(np.concatenate([gates, dc], axis=1)[order], starts, axis=0)
            back = back * (1 - z) + through * r + gates @ w["gates"].T
        return grad, h

    def fit(self, tokens: np.ndarray, first: int, updates: int = UPDATES, streams: int = STREAMS,
            rate: float = RATE) -> GatedNetwork:
        """Truncated backpropagation over one long row of classes, read as parallel streams.

        ``first`` is the class that ends a text; the state is cleared after it.
        """
        streams = max(1, min(streams, len(tokens) // (SPAN + 1)))
        length = len(tokens) // streams
        rows = tokens[: streams * length].reshape(streams, length).T
        if length < 2:
            return self
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        h, at = np.zeros((streams, self.hidden), np.float32), 0
        for t in range(1, updates + 1):
            if at + 1 >= length:
                h, at = np.zeros_like(h), 0
            span = rows[at: at + SPAN + 1]
            grad, h = self._gradients(h, span)
            h[span[-1] == first] = 0
            at += SPAN
            now = rate * min(1, 2 * (1 - t / (updates + 1)))
            for k, g in grad.items():
                g = np.clip(g, -0.1, 0.1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (now * mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return self

    def read_through(self, tokens: np.ndarray, first: int, rate: float) -> GatedNetwork:
        """Learn from every token once; few tokens are read as fewer streams, for enough updates."""
        streams = min(MOST_STREAMS, max(1, len(tokens) // (SPAN * LEAST_UPDATES)))
        return self.fit(tokens, first, -(-len(tokens) // (streams * SPAN)), streams, rate)

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, packed: np.ndarray) -> None:
        """Take over the weights that ``packed`` gave."""
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = packed[at: at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def score(self, tokens: np.ndarray, first_token: np.ndarray, start: int, window: int = 32) -> np.ndarray:
        """Log-probability of each text's classes; texts are slices of ``tokens``.

        Texts run side by side, longest first, and each carries its state from window
        to window until it ends. Before the first token, ``start`` is read.
        """
        lengths = np.diff(first_token)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = first_token[:-1][order], lengths[order]
        total = np.zeros(len(order))
        h = np.zeros((len(order), self.hidden), np.float32)
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # texts with more than t tokens
        read = np.full(len(order), start, np.int64)
        for begin in range(0, longest, window):
            states, targets, rows = [], [], []
            for t in range(begin, min(begin + window, longest)):
                n = active[t]
                h, _ = self.step(h[:n], read[:n])
                read = tokens[begins[:n] + t]
                states.append(h)
                targets.append(read)
                rows.append(np.arange(n))
            target, row = np.concatenate(targets), np.concatenate(rows)
            for k in range(0, len(target), 65_536):
                some = slice(k, k + 65_536)
                total += np.bincount(row[some], self._of_targets(_rows(states, some), target[some]), minlength=len(total))
        out = np.zeros(len(order))
        out[order] = total
        return out


def _rows(parts: list[np.ndarray], some: slice) -> np.ndarray:
    """Rows ``some`` of the concatenation of ``parts``, copying only those."""
    out, at = [], 0
    for part in parts:
        low, high = max(some.start - at, 0), min(some.stop - at, len(part))
        if low < high:
            out.append(part[low:high])
        at += len(part)
    return np.concatenate(out)
