"""A priority queue that may outgrow memory, for passing messages forward through sorted nodes."""

from __future__ import annotations

import heapq
import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import Any

#: Messages that a queue holds in memory.
IN_MEMORY = 200_000
#: Sorted runs on disk before they are merged into one.
MOST_RUNS = 32
_BLOCK = 1000


def _stored(items: Iterable[tuple]) -> Iterator[tuple]:
    """``items`` from an unnamed file of this task, which goes with it; a repeated task writes its own."""
    file = tempfile.TemporaryFile()
    items = iter(items)
    while block := list(itertools.islice(items, _BLOCK)):
        pickle.dump(block, file, pickle.HIGHEST_PROTOCOL)
    file.seek(0)

    def read() -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    return read()


class SpillingQueue:
    """Gives the smallest message first.  Messages are tuples that begin with the label of the node that receives them."""

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.number = itertools.count()

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.in_memory:
            self._add_run(sorted(self.heap))
            self.heap = []
            if len(self.runs) > MOST_RUNS:
                runs, self.runs = self.runs, []
                self._add_run(heapq.merge(*(itertools.chain([head], rest) for head, _, rest in runs)))

    def _add_run(self, items: Iterable[tuple]) -> None:
        run = _stored(items)
        heapq.heappush(self.runs, (next(run), next(self.number), run))

    def _first(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def _pop(self) -> tuple:
        if not self.runs or (self.heap and self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        head, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return head

    def up_to(self, label: Any) -> Iterator[tuple]:
        """Remove and give all messages to ``label`` and to those before it, in order."""
        while (first := self._first()) is not None and first[0] <= label:
            yield self._pop()

    def __iter__(self) -> Iterator[tuple]:
        """Remove and give everything that is left, in order."""
        while self._first() is not None:
            yield self._pop()
