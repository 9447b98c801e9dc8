"""A linear-chain conditional random field with two states, over many documents at once."""

from __future__ import annotations

import numpy as np


def recur(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) for all t, from x[-1] = 1.

    Such steps combine like 2x2 matrices, so the row is cut into about
    sqrt(n) pieces that advance together instead of one step at a time.
    """
    n = len(a)
    length = max(1, int(np.sqrt(n)))
    pieces = -(-n // length)
    fill = pieces * length - n

    def laid(x, rest):
        return np.ascontiguousarray(np.concatenate([x, np.full(fill, rest)]).reshape(pieces, length).T)

    a, b, c, d = laid(a, 1.0), laid(b, 0.0), laid(c, 0.0), laid(d, 1.0)
    p, q, r, s = np.ones(pieces), np.zeros(pieces), np.zeros(pieces), np.ones(pieces)
    for t in range(length):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        total = p + q + r + s
        p, q, r, s = p / total, q / total, r / total, s / total
    starts = np.ones(pieces)
    for k in range(1, pieces):
        x = starts[k - 1]
        starts[k] = (p[k - 1] * x + q[k - 1]) / (r[k - 1] * x + s[k - 1])
    out, x = np.empty((length, pieces)), starts
    for t in range(length):
        x = out[t] = (a[t] * x + b[t]) / (c[t] * x + d[t])
    return out.T.reshape(-1)[:n]


class Chain:
    """State 1 against state 0: ``moves[i, j]`` scores a step from i to j, ``start`` a document's first word in state 1."""

    def __init__(self):
        self.moves, self.start = np.zeros((2, 2)), 0.0

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of state 1 at each word, and the expected steps i to j (a 2x2 sum), by forward-backward.

        ``scores`` are the words' log odds for state 1; ``first`` marks each document's first word.
        """
        if not len(scores):
            return np.empty(0), np.zeros((2, 2))
        m, g = np.exp(self.moves), np.exp(np.clip(scores, -30, 30))
        one, zero = np.ones(len(g)), np.zeros(len(g))
        forward = recur(
            np.where(first, 0, g * m[1, 1]), np.where(first, g * np.exp(self.start), g * m[0, 1]),
            np.where(first, 0, m[1, 0]), np.where(first, 1, m[0, 0]),
        )
        ahead, last = np.append(g[1:], 1.0), np.append(first[1:], True)
        steps = (np.where(last, zero, m[1, 1] * ahead), np.where(last, one, m[1, 0]), np.where(last, zero, m[0, 1] * ahead), np.where(last, one, m[0, 0]))
        backward = recur(*(x[::-1] for x in steps))[::-1]
        odds = forward * backward
        go = np.flatnonzero(~last)
        to = g[go + 1] * backward[go + 1]
        pairs = np.stack([m[0, 0] * np.ones(len(go)), m[0, 1] * to, forward[go] * m[1, 0], forward[go] * m[1, 1] * to])
        return odds / (1 + odds), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
