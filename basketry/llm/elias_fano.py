"""Elias-Fano coding of monotone integer sequences, read in bulk with numpy.

The low bytes of each value are stored as they are. The high parts are a bit
vector with a one for each value and a zero for each step of the high part,
so a value takes little more than its low bytes.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a sequence of non-decreasing unsigned 64-bit integers."""
    values = values.astype("<u8")
    count = len(values)
    spread = int(values[-1]) // count if count else 0
    width = min(7, (spread.bit_length() + 6) // 8)
    high = (values >> np.uint64(8 * width)) + np.arange(count, dtype=np.uint64)
    words = np.zeros((int(high[-1]) >> 6) + 1 if count else 1, dtype=np.uint64)
    np.bitwise_or.at(words, (high >> np.uint64(6)).astype(np.int64), _ONE << (high & np.uint64(63)))
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    low = np.ascontiguousarray(values.view(np.uint8).reshape(count, 8)[:, :width])
    return {"low": low.reshape(-1), "width": np.array([width]), "high": words, "before": before.astype(np.uint32)}


class EliasFano:
    """Reads values by index and finds successors within ranges of indexes."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.width = int(arrays["width"][0])
        self.low = arrays["low"].reshape(-1, self.width) if self.width else arrays["low"]
        self.high, self.before = arrays["high"], arrays["before"]

    def __len__(self) -> int:
        return int(self.before[-1])

    def values(self, index: np.ndarray) -> np.ndarray:
        """The values at the given indexes."""
        index = index.astype(np.int64)
        word = np.searchsorted(self.before, index, side="right") - 1
        rest, bits = (index - self.before[word]).astype(np.uint8), self.high[word]
        place = np.zeros(len(index), dtype=np.uint64)
        # Halve the word again and again, going to the half that holds the wanted one.
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            beyond = rest >= ones
            rest = rest - ones * beyond
            step = beyond * np.uint64(half)
            bits, place = bits >> step, place + step
        high = word.astype(np.uint64) * np.uint64(64) + place - index.astype(np.uint64)
        out = np.zeros((len(index), 8), dtype=np.uint8)
        if self.width:
            out[:, : self.width] = self.low[index]
        return out.view("<u8").reshape(-1) | (high << np.uint64(8 * self.width))

    def successors(self, wanted: np.ndarray, start: np.ndarray, end: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted value, the index of the first value not below it in [start, end), and whether it is equal.

        ``floor`` and ``ceiling`` bound the values of each range. The search guesses
        each place from how far the wanted value lies between them.
        """
        low, high = start.astype(np.int64), end.astype(np.int64)
        found = np.zeros(len(wanted), dtype=bool)
        active = np.flatnonzero(low < high)
        x, a, b, va, vb = wanted[active], low[active], high[active], floor[active], ceiling[active]
        turn = 0
        while len(active):
            # Every fourth step halves the range, so that uneven values cannot slow the search.
            share = np.clip((x - va).astype(np.float64) / np.maximum((vb - va).astype(np.float64), 1.0), 0, 1) if turn % 4 < 3 else 0.5
            middle = np.minimum(a + (share * (b - a)).astype(np.int64), b - 1)
            value = self.values(middle)
            less, equal = value < x, value == x
            a, va = np.where(less, middle + 1, a), np.where(less, value, va)
            b, vb = np.where(less, b, middle), np.where(less, vb, value)
            a = np.where(equal, middle, a)
            done = equal | (a >= b)
            low[active[done]], found[active[equal]] = a[done], True
            keep = ~done
            active, x, a, b, va, vb = active[keep], x[keep], a[keep], b[keep], va[keep], vb[keep]
            turn += 1
        return low, found
