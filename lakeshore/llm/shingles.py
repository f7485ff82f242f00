"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C17)
BYTE_VALUES = np.random.default_rng(2024).integers(1, 2 ** 63, 256, dtype=np.uint64)
PLACE = np.random.default_rng(2025).integers(1, 2 ** 63, 16, dtype=np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    if len(POWERS["up"]) < size:
        inverse = np.uint64(pow(int(FACTOR), -1, 2 ** 64))
        for name, factor in (("up", FACTOR), ("down", inverse)):
            steps = np.full(max(size, 1 << 20), factor)
            steps[0] = 1
            POWERS[name] = np.cumprod(steps)
    return POWERS["up"], POWERS["down"]


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer words
    than a shingle has one shingle of all its words; a text without words has none.
    """
    data = [t.encode("utf-8").lower() for t in texts]
    ends = np.cumsum([len(d) + 1 for d in data])
    raw = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    up, down = powers(len(raw) + 1)
    space = SPACE[raw]
    before = np.concatenate([[True], space[:-1]])
    starts, stops = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * up[:len(raw)])])
    hashed = mixed((sums[stops] - sums[starts]) * down[starts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    total = sum((hashed[i:len(hashed) - words + 1 + i] * PLACE[i] for i in range(words)),
                np.zeros(max(0, len(hashed) - words + 1), np.uint64)) if len(hashed) >= words else np.zeros(0, np.uint64)
    total, first, sets = mixed(total), 0, []
    for n in counts:
        if n >= words:
            sets.append(np.unique(total[first:first + n - words + 1]))
        elif n:
            sets.append(mixed((hashed[first:first + n] * PLACE[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
        first += n
    return sets
