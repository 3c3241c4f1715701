"""The words of a batch of texts as one buffer in which neighbouring words form contiguous phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from creditlens.llm.text import Texts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class JoinedWords:
    """Words with A-Z lower-cased, each followed by one space: words i to j are ``data[starts[i]:ends[j]]``.

    ``first`` holds the index of each text's first word, and the number of words at the end.
    """

    def __init__(self, texts: Texts, member: np.ndarray):
        starts, ends = texts.runs(member)
        self.first = np.searchsorted(starts, texts.bounds)
        sizes = ends - starts
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        total = int(self.ends[-1]) + 1 if len(sizes) else 0
        filled = np.ones(total, bool)
        filled[self.ends] = False
        self.data = np.full(total, 0x20, np.uint8)
        self.data[filled] = _LOWER[texts.data[member[texts.data]]]

    def spelled(self, start: int, stop: int) -> pa.LargeBinaryArray:
        """Words ``start`` to ``stop`` as Arrow values, each with the space after it."""
        if start == stop:
            return pa.array([], pa.large_binary())
        low = self.starts[start]
        offsets = np.append(self.starts[start:stop], self.ends[stop - 1] + 1) - low
        return pa.Array.from_buffers(pa.large_binary(), stop - start,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(self.data[low:])])
