"""A Burkhard-Keller tree of 64-bit fingerprints that can be stored in a single table row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_UINT64_MASK = (1 << 64) - 1


def hamming_distance(a: int, b: int) -> int:
    """Return the number of bits that differ between two signed or unsigned 64-bit integers."""
    return ((a ^ b) & _UINT64_MASK).bit_count()


def build_parent_indices(values: Sequence[int]) -> list[int]:
    """Insert distinct values in order, and return each node's parent index (-1 for the root)."""
    parents: list[int] = []
    children: list[dict[int, int]] = [{} for _ in values]
    for node, value in enumerate(values):
        parent, child = -1, 0
        while child != node:
            parent = child
            child = children[parent].setdefault(
                hamming_distance(values[parent], value), node
            )
        parents.append(parent)
    return parents


class BKTree:
    """A BK-tree in which children are keyed by their Hamming distance to the parent."""

    def __init__(self, values: Sequence[int], parents: Sequence[int]):
        self._values = values
        self._children: list[dict[int, int]] = [{} for _ in values]
        for node, parent in enumerate(parents[1:], 1):
            self._children[parent][
                hamming_distance(values[parent], values[node])
            ] = node

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values within Hamming distance `radius` of `query`.

        All values in an edge's subtree are at that edge's distance from the parent. By the triangle
        inequality, only edges within `radius` of the query's own distance can lead to a match.
        """
        stack = [0]
        while stack:
            node = stack.pop()
            distance = hamming_distance(self._values[node], query)
            if distance <= radius:
                yield self._values[node]
            for edge_distance, child in self._children[node].items():
                if abs(edge_distance - distance) <= radius:
                    stack.append(child)
