"""Static range asymmetric numeral system over numpy arrays.

A block is up to ``BLOCK`` ids, coded by ``LANES`` interleaved states that share
one stream of 32-bit words. Blocks don't depend on each other: the states and
word position of a block are a checkpoint from which it decodes alone. All
blocks of a batch are coded side by side, one array operation per step.
"""

from __future__ import annotations

import numpy as np

SCALE = 20  # frequencies add up to 2**SCALE
BLOCK, LANES = 4096, 4
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
WORD = np.uint64(32)
TOP = np.uint64(63 - SCALE)
BITS = np.uint64(SCALE)
WHOLE = np.uint64(1 << SCALE)
MASK = np.uint64((1 << SCALE) - 1)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to a total of 2**SCALE; every id that occurs keeps a share of at least one."""
    counts = counts.astype(np.int64)
    used = int((counts > 0).sum())
    if not used:
        return counts
    room = (1 << SCALE) - used
    if room < 0:
        raise ValueError(f"more than {1 << SCALE} different ids")
    total = int(counts.sum())
    scaled = np.array([int(c) * room // total + (c > 0) for c in counts], np.int64)
    scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return scaled


class RangeCoder:
    def __init__(self, frequencies: np.ndarray):
        # One more entry with the whole range: coding it changes nothing, so it fills up short rows.
        self.frequency = np.append(frequencies, 1 << SCALE).astype(np.uint64)
        self.start = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies) - 1)), frequencies)

    def encode(self, blocks: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """(states, words) of each block."""
        order, lengths, active = _by_length([len(b) for b in blocks])
        rows = np.full((len(blocks), len(active) * LANES), len(self.frequency) - 1, np.int32)
        for row, i in zip(rows, order):
            row[: len(blocks[i])] = blocks[i]
        steps = _turned(rows.reshape(len(blocks), len(active), LANES))
        states = np.full(len(blocks) * LANES, LOW)
        words, owners = [], []
        few = np.min_scalar_type(len(blocks))  # small numbers are sorted much faster
        for step in range(len(active) - 1, -1, -1):
            n = active[step] * LANES
            ids, x = steps[step].reshape(-1)[:n], states[:n]
            f = self.frequency.take(ids)
            full = np.flatnonzero(x >= f << TOP)
            high = x[full]
            words.append(high.astype("<u4"))
            owners.append((full // LANES).astype(few))
            x[full] = high >> WORD
            # The same as (x // f << SCALE) + x % f + start, with one division.
            x += x // f * (WHOLE - f) + self.start.take(ids)
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        owner = np.concatenate(owners[::-1]) if owners else np.empty(0, few)
        stream = stream[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(blocks)))
        states = states.reshape(-1, LANES)
        out: list = [None] * len(blocks)
        for k, i in enumerate(order):
            begin = ends[k - 1] if k else 0
            out[i] = states[k].astype("<u8").tobytes(), stream[begin : ends[k]].tobytes()
        return out

    def decode(self, blocks: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
        """The ids of each (length, states, words)."""
        order, lengths, active = _by_length([b[0] for b in blocks])
        steps = np.zeros((len(active), len(blocks), LANES), self.symbol.dtype)
        states = np.array([np.frombuffer(blocks[i][1], "<u8") for i in order], np.uint64).reshape(-1, LANES)
        stream = np.frombuffer(b"".join(blocks[i][2] for i in order) + b"\0\0\0\0", "<u4").astype(np.uint64)
        at = np.cumsum([0, *(len(blocks[i][2]) // 4 for i in order)])[:-1]
        lanes = np.arange(LANES)
        for step, (n, going) in enumerate(zip(active, [*active[1:], 0])):
            x = states[:n]
            slot = x & MASK
            ids = self.symbol.take(slot.view(np.int64))
            steps[step, :n] = ids
            last = x[going:].copy()
            x >>= BITS
            x *= self.frequency.take(ids)
            x += slot - self.start.take(ids)
            # Only the last step of a block may have fewer ids than lanes.
            x[going:] = np.where(step * LANES + lanes < lengths[going:n, None], x[going:], last)
            block, lane = np.nonzero(x < LOW)
            if len(block):
                # Each state that ran low takes the next word of its block.
                taken = np.bincount(block, minlength=n)
                earlier = np.cumsum(taken) - taken
                word = (at[:n] - earlier).take(block) + np.arange(len(block))
                x[block, lane] = x[block, lane] << WORD | stream.take(word, mode="clip")
                at[:n] += taken
        if (states != LOW).any():
            raise ValueError("damaged block: the coder did not end where it began")
        rows = _turned(steps).reshape(len(blocks), -1)
        out: list = [None] * len(blocks)
        for k, i in enumerate(order):
            out[i] = rows[k, : lengths[k]]
        return out


def _turned(ids: np.ndarray) -> np.ndarray:
    """Swaps blocks and steps, so that what is used together lies together in memory."""
    return np.ascontiguousarray(ids.swapaxes(0, 1))


def _by_length(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Blocks from longest to shortest, their lengths, and how many are still running at each step."""
    sizes = np.array(lengths, np.int64)
    order = np.argsort(-sizes, kind="stable")
    steps = -(-sizes[order] // LANES)
    longest = int(steps[0]) if len(steps) else 0
    return order, sizes[order], [int(n) for n in np.searchsorted(-steps, -np.arange(longest), side="left")]
