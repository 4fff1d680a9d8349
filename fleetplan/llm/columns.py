"""Text columns as numpy arrays, and how Python stages take them in.

Words are runs of characters other than the six ASCII white-space characters
(space and 0x09-0x0D). Hashing all words of many texts at once in numpy keeps
per-word Python objects out of the hot loops.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are joined and hashed in pieces of about this many characters, so a
# task's memory follows the piece (or its longest text), not the batch.
CHUNK_CHARS = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the output."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first index, texts) pieces of at most ``chars`` characters, or one text; None reads as ''."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > chars:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def code_points(texts: Sequence[str]) -> np.ndarray:
    """Code points of the texts, each followed by one newline."""
    joined = "\n".join(texts) + "\n"
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _BACK)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words:
    """The words of some texts: ``hash``, ``text`` (index), ``start`` and ``end`` (in ``points``)."""

    def __init__(self, texts: Sequence[str], lower: bool = True):
        points = code_points(texts)
        if lower:
            points = np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)
        space = (points == 32) | ((points >= 9) & (points <= 13))
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edge = np.concatenate(([0], edge))
        self.points, self.space = points, space
        self.start, self.end = edge[0::2], edge[1::2]
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        self.text = np.searchsorted(ends, self.start, side="right")
        self.count = np.bincount(self.text, minlength=len(texts))
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the character spans [start, end); equal spans have equal hashes."""
        if not hasattr(self, "_sums"):
            up, _ = _power_tables(len(self.points) + 1)
            self._sums = np.zeros(len(self.points) + 1, np.uint64)
            np.cumsum((self.points.astype(np.uint64) + np.uint64(1)) * up[: len(self.points)], out=self._sums[1:])
        _, back = _power_tables(len(self.points) + 1)
        return mix((self._sums[end] - self._sums[start]) * back[start])
