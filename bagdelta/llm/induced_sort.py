"""Induced sorting of suffixes, with the length of their common prefixes.

Suffixes that begin at an anchor are sorted first, by a priority queue that keeps sorted
runs on disk once they outgrow memory. The order of the suffixes that begin one byte
further left follows from it: sort by that byte alone and keep the order among equals.
The common prefix of two new neighbours is one longer than the shortest common prefix
between them in the order before. Repeating this step sorts all suffixes to the left of
the anchors without comparing any text again.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Context(NamedTuple):
    """An anchor with the text around it that its windows cover, and where it stands."""

    gram: int
    right: bytes
    left: bytes
    doc: int
    source: int
    at: int


class SuffixQueue:
    """A priority queue of contexts, ordered by anchor and the text from there on."""

    def __init__(self, memory: int = 48 << 20) -> None:
        self.memory, self.held = memory, 0
        self.run: list[Context] = []
        self.files: list = []

    def push(self, context: Context) -> None:
        """Add a context; a full run is sorted and moved to a temporary file."""
        self.run.append(context)
        self.held += 300 + len(context.right) + len(context.left)
        if self.held > self.memory:
            self.run.sort()
            file = tempfile.TemporaryFile()
            for at in range(0, len(self.run), 1_000):
                pickle.dump(self.run[at : at + 1_000], file, protocol=5)
            file.seek(0)
            self.files.append(file)
            self.run, self.held = [], 0

    @staticmethod
    def _read(file) -> Iterator[Context]:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return

    def pop_groups(self, size: int) -> Iterator[list[Context]]:
        """All contexts in order, in lists of about ``size`` that end where the anchor changes."""
        self.run.sort()
        group: list[Context] = []
        for context in heapq.merge(*map(self._read, self.files), self.run):
            if len(group) >= size and context.gram != group[-1].gram:
                yield group
                group = []
            group.append(context)
        if group:
            yield group
        for file in self.files:
            file.close()
        self.run, self.files, self.held = [], [], 0


def _rows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of a byte matrix, and their lengths."""
    joined = b"".join(t.ljust(width, b"\0") for t in texts)
    return np.frombuffer(joined, dtype=np.uint8).reshape(len(texts), width), np.array([len(t) for t in texts])


def later_windows(contexts: list[Context], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` bytes whose text also begins earlier, as (row of its context, bytes left of the anchor).

    ``contexts`` are sorted. A context owns the windows that its text holds whole.
    """
    right, right_size = _rows([c.right for c in contexts], size)
    left, left_size = _rows([c.left[::-1] for c in contexts], max(1, max(len(c.left) for c in contexts)))
    age = np.empty(len(contexts), dtype=np.int64)
    age[np.lexsort(([c.at for c in contexts], [c.source for c in contexts], [c.doc for c in contexts]))] = np.arange(len(contexts))

    order = np.arange(len(contexts))
    common = np.zeros(len(contexts), dtype=np.int64)  # with the suffix before, in the order
    differs = right[1:] != right[:-1]
    reach = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    common[1:] = np.minimum(reach, np.minimum(right_size[1:], right_size[:-1]))

    rows, offsets = [], []
    for offset in range(left.shape[1] + 1):
        begins = np.flatnonzero(common < size)
        many = np.diff(np.append(begins, len(order))) > 1
        if many.any():
            first = np.minimum.reduceat(age[order], begins)
            later = order[age[order] != np.repeat(first, np.diff(np.append(begins, len(order))))]
            rows.append(later)
            offsets.append(np.full(len(later), offset))
        staying = np.flatnonzero(left_size[order] > offset)
        if len(staying) < 2:
            break
        letter = left[order[staying], offset]
        moved = np.argsort(letter, kind="stable")
        place, letter = staying[moved], letter[moved]
        same = np.flatnonzero(letter[1:] == letter[:-1]) + 1
        spans = np.stack([place[same - 1] + 1, place[same] + 1], axis=1).reshape(-1)
        least = np.minimum.reduceat(np.append(common, 0), spans)[::2] if len(spans) else spans
        order = order[place]
        common = np.zeros(len(order), dtype=np.int64)
        common[same] = least + 1
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate(offsets)
