"""A small bidirectional gated recurrent network over bytes, in numpy.

Each direction reads a window byte by byte and keeps a state of a few numbers;
at every position both states together give the probability of each class. It
is trained by backpropagation through time on the labels of all positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
STATE = 8
#: Windows evaluated together, so that the arrays of a step stay in the processor's cache.
TOGETHER = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One reading direction: what each byte adds to the gates, and what the state adds."""

    table: np.ndarray  # 256 x 3 STATE
    recur: np.ndarray  # STATE x 3 STATE
    out: np.ndarray  # STATE x classes

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Scores (position, class, window) for windows given as (position, window).

        The same step as in ``states``, with each gate in an array of its own
        and the sigmoid written as a hyperbolic tangent, halved beforehand.
        """
        update, reset, new = (np.ascontiguousarray(x) for x in np.split(self.table, 3, axis=1))
        by_update, by_reset, by_new = (np.ascontiguousarray(x) for x in np.split(self.recur, 3, axis=1))
        update, by_update, reset, by_reset, by_new = (0.5 * x for x in (update, by_update, reset, by_reset, by_new))
        out = np.ascontiguousarray(self.out.T)
        h = np.zeros((windows.shape[1], len(self.recur)), dtype=np.float32)
        found = np.empty((len(windows), len(out), windows.shape[1]), dtype=np.float32)
        spare = np.empty_like(h)
        for t, octets in enumerate(windows):
            z, r, n = (x.take(octets, axis=0) for x in (update, reset, new))
            z += np.matmul(h, by_update, out=spare)
            np.tanh(z, out=z)
            r += np.matmul(h, by_reset, out=spare)
            np.tanh(r, out=r)
            np.matmul(h, by_new, out=spare)
            r += 1
            r *= spare
            n += r
            np.tanh(n, out=n)
            h -= n
            z += 1
            z *= 0.5
            h *= z
            h += n
            np.matmul(out, h.T, out=found[t])
        return found

    def states(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """All states, and what the backward pass needs of each step."""
        size = self.recur.shape[0]
        h = np.zeros((windows.shape[1], size), dtype=np.float32)
        states, kept = [], []
        for octets in windows:
            a, u = self.table[octets], h @ self.recur
            z = _sigmoid(a[:, :size] + u[:, :size])
            r = _sigmoid(a[:, size : 2 * size] + u[:, size : 2 * size])
            n = np.tanh(a[:, 2 * size :] + r * u[:, 2 * size :])
            kept.append((h, z, r, n, u[:, 2 * size :]))
            h = n + z * (h - n)
            states.append(h)
        return np.array(states), kept

    def gradients(self, windows: np.ndarray, kept: list[tuple], from_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``table`` and ``recur``, given those of the states; walks back through time."""
        d_recur = np.zeros_like(self.recur)
        d_inputs = np.empty((*windows.shape, self.table.shape[1]), dtype=np.float32)
        later = np.zeros_like(from_out[0])
        for t in range(len(windows) - 1, -1, -1):
            h, z, r, n, u = kept[t]
            d = from_out[t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (h - n) * z * (1 - z)
            dr = dn * u * r * (1 - r)
            d_inputs[t] = np.concatenate([dz, dr, dn], axis=1)
            through = np.concatenate([dz, dr, dn * r], axis=1)
            d_recur += h.T @ through
            later = d * z + through @ self.recur.T
        d_table = np.zeros_like(self.table)
        np.add.at(d_table, windows.ravel(), d_inputs.reshape(-1, d_inputs.shape[2]))
        return [d_table, d_recur]


@dataclass
class Network:
    ahead: Direction
    back: Direction
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities (position, class, window) for windows given as (position, window)."""
        windows = windows.astype(np.intp)
        scores = self.ahead.logits(windows)
        scores += self.back.logits(windows[::-1])[::-1]
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """For each non-empty text the mean class probabilities over all of its bytes."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        windows_of = -(-lengths // WINDOW)
        total = np.zeros((len(texts), len(self.bias)))
        padded = b"".join([t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, windows_of)])
        windows = np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows_of)
        first = np.repeat(np.cumsum(windows_of) - windows_of, windows_of)
        filled = np.minimum(lengths[owner] - (np.arange(len(owner)) - first) * WINDOW, WINDOW)
        for at in range(0, len(windows), TOGETHER):
            part = slice(at, at + TOGETHER)
            found = self.probabilities(windows[part].T)
            found *= (np.arange(WINDOW)[:, None] < filled[part])[:, None, :]
            np.add.at(total, owner[part], found.sum(axis=0).T)
        return total / np.maximum(lengths, 1)[:, None]


def _new(rng: np.random.Generator, classes: int) -> Network:
    def direction() -> Direction:
        draw = [rng.normal(0, s, n) for s, n in ((0.3, (256, 3 * STATE)), (0.3, (STATE, 3 * STATE)), (0.3, (STATE, classes)))]
        return Direction(*(x.astype(np.float32) for x in draw))

    return Network(direction(), direction(), np.zeros(classes, dtype=np.float32))


def train(windows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 500, batch: int = 128) -> Network:
    """Fits a network to windows (one per row) and their labels with Adam; the same input gives the same network."""
    rng = np.random.default_rng(0)
    net = _new(rng, classes)
    weights = [net.ahead.table, net.ahead.recur, net.ahead.out, net.back.table, net.back.recur, net.back.out, net.bias]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = np.ascontiguousarray(windows[pick].T), labels[pick]
        ahead, kept_ahead = net.ahead.states(x)
        back, kept_back = net.back.states(x[::-1])
        scores = ahead @ net.ahead.out + (back @ net.back.out)[::-1] + net.bias
        wrong = np.exp(scores - scores.max(axis=2, keepdims=True))
        wrong /= wrong.sum(axis=2, keepdims=True)
        wrong[:, np.arange(batch), y] -= 1
        wrong /= wrong.shape[0] * batch
        grads = []
        for side, states, kept, seen, off in (
            (net.ahead, ahead, kept_ahead, x, wrong),
            (net.back, back, kept_back, x[::-1], wrong[::-1]),
        ):
            grads += side.gradients(seen, kept, off @ side.out.T)
            grads.append(np.tensordot(states, off, axes=([0, 1], [0, 1])))
        grads.append(wrong.sum(axis=(0, 1)))
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        rate = 0.02 * min(1.0, 2 * (1 - step / steps) + 0.02)
        for w, g, m, s in zip(weights, grads, mean, spread):
            g *= min(1.0, 1.0 / max(norm, 1e-12))
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net
