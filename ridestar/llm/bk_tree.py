"""BK-tree over 64-bit fingerprints."""

from __future__ import annotations


class BKTree:
    """Fingerprints arranged so that a search by Hamming distance visits few of them.

    A node's children are keyed by their integer distance to the node.  By the
    triangle inequality, whatever lies within ``radius`` of a query hangs below
    edges within ``radius`` of the query's own distance; other edges are not
    followed.
    """

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        """Insert a fingerprint; one that is present already is left alone."""
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """The fingerprints at most ``radius`` bits from ``value``."""
        found = []
        pending = [self.root] if self.root else []
        while pending:
            other, children = pending.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            if len(children) > 2 * radius + 1:
                near = (children.get(d) for d in range(distance - radius, distance + radius + 1))
                pending += [child for child in near if child]
            else:
                pending += [child for d, child in children.items() if abs(d - distance) <= radius]
        return found
