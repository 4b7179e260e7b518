"""Decision diagrams of filter failures, weighted by counts, whose levels can be reordered."""

from __future__ import annotations

from collections.abc import Iterator

Weight = tuple[int, ...]


class Diagram:
    """What documents fail which filters: one level for each filter, in the order of ``order``.

    A node leads to one node of the next level for documents that fail the
    level's filter and to one for those that pass. Equal nodes are one node. Each
    carries the counts of all documents below it.
    """

    def __init__(self, filters: int, counts: dict[int, Weight]):
        """``counts`` has the counts of each mask of failures, where bit i stands for filter i."""
        self.order = list(range(filters))
        none = (0,) * len(next(iter(counts.values()), ()))
        leaves: dict[Weight, int] = {}
        below = [leaves.setdefault(counts.get(mask, none), len(leaves)) for mask in range(2 ** filters)]
        self.weights = [list(leaves)]
        self.nodes: list[list[tuple[int, int]]] = []
        for _ in range(filters):
            # The lowest level decides the last filter, which is the highest bit of the masks left.
            half = len(below) // 2
            table: dict[tuple[int, int], int] = {}
            below = [table.setdefault(pair, len(table)) for pair in zip(below[half:], below[:half])]
            self.nodes.insert(0, list(table))
            self.weights.insert(0, self._sums(list(table), self.weights[0]))

    @staticmethod
    def _sums(nodes: list[tuple[int, int]], weights: list[Weight]) -> list[Weight]:
        return [tuple(map(sum, zip(weights[fails], weights[passes]))) for fails, passes in nodes]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; only the nodes of these two levels change."""
        upper, lower = self.nodes[level], self.nodes[level + 1]
        table: dict[tuple[int, int], int] = {}
        for i, (fails, passes) in enumerate(upper):
            upper[i] = tuple(table.setdefault((lower[fails][side], lower[passes][side]), len(table)) for side in (0, 1))
        self.nodes[level + 1] = list(table)
        self.weights[level + 1] = self._sums(self.nodes[level + 1], self.weights[level + 2])
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Filter, removed and kept documents for each step of the path that passes every filter."""
        node = 0
        for level, which in enumerate(self.order):
            fails, node = self.nodes[level][node]
            yield which, self.weights[level + 1][fails], self.weights[level + 1][node]


def swaps(filters: int) -> Iterator[int]:
    """The levels to swap, one after the other, to pass through all orders of the filters once."""
    if filters < 2:
        return
    last = filters - 1
    down = True
    for level in [*swaps(last), None]:
        yield from reversed(range(last)) if down else range(last)
        if level is not None:
            yield level + 1 if down else level
        down = not down
