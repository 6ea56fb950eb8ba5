"""Sorted runs of byte strings: front-coded for exchange, merged by a loser tree.

Strings that share their first ``HEAD`` bytes form a group.  A run stores a group's
head once, and of each further string only the length of the prefix it shares with
the one before, and the rest.  Heads lie side by side, so a reader can pick the groups
it needs without decoding the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

HEAD = 16


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known] == b[known]:
        known += 1
    return known


def pack(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays as one compressed string."""
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    return zstandard.compress(np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(parts), 3)


def unpack(packed: bytes, types: list) -> list:
    """The arrays of :func:`pack`; type ``bytes`` gives a string."""
    data = zstandard.decompress(packed)
    ends = np.cumsum([8 * len(types), *np.frombuffer(data, np.int64, len(types))])
    parts = [data[a:b] for a, b in zip(ends, ends[1:])]
    return [part if kind is bytes else np.frombuffer(part, kind) for part, kind in zip(parts, types)]


def front_coded(strings: list[bytes]) -> bytes:
    """A run of sorted strings of at least ``HEAD`` bytes."""
    heads, sizes, shared, tails = [], [], [], []
    before = b""
    for string in strings:
        if string[:HEAD] != before[:HEAD]:
            heads.append(string[:HEAD])
            sizes.append(0)
            common = HEAD
        else:
            common = common_prefix(before, string, HEAD)
        sizes[-1] += 1
        shared.append(common)
        tails.append(string[common:])
        before = string
    lengths = np.array([len(t) for t in tails], np.int32)
    return pack(b"".join(heads), np.array(sizes, np.int32), np.array(shared, np.int32), lengths, b"".join(tails))


class Run:
    """A front-coded run, read group by group."""

    def __init__(self, packed: bytes):
        heads, self.sizes, shared, lengths, self.tails = unpack(packed, [bytes, np.int32, np.int32, np.int32, bytes])
        self.heads = np.frombuffer(heads, f"V{HEAD}")
        self.shared, self.ends = shared, np.cumsum(lengths, dtype=np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def strings(self, groups: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
        """(string, length of the prefix shared with the one before, place in the run) of some groups, in order."""
        last_head = b""
        for group in groups.tolist():
            head = self.heads[group].tobytes()
            first, size = int(self.firsts[group]), int(self.sizes[group])
            begin = int(self.ends[first - 1]) if first else 0
            string = head
            common = common_prefix(last_head, head)
            for k, (shared, end) in enumerate(zip(self.shared[first : first + size].tolist(), self.ends[first : first + size].tolist())):
                string = string[:shared] + self.tails[begin:end]
                yield string, shared if k else common, first + k
                begin = end
            last_head = head


def merged(runs: list[Iterator[tuple[bytes, int, int]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """(string, prefix shared with the string before, run, place) of all runs, in order.

    A loser tree.  Every waiting string is kept with the length of the prefix it shares
    with the last string that went past it.  Of two strings the one that shares more
    comes first, without a look at their bytes; only when both share equally much are
    they compared, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    current: list[tuple[bytes, int, int] | None] = [next(run, None) for run in runs] + [None] * (width - len(runs))
    shares = [0] * width

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; the loser's share becomes that with the winner."""
        if current[b] is None:
            return True
        if current[a] is None:
            return False
        if shares[a] != shares[b]:
            return shares[a] > shares[b]
        x, y = current[a][0], current[b][0]
        common = common_prefix(x, y, shares[a])
        first = common == len(x) or (common < len(y) and x[common] < y[common])
        shares[b if first else a] = common
        return first

    losers = [0] * width
    level = list(range(width))
    while len(level) > 1:  # the first games, from the leaves to the root
        nodes = len(level) // 2
        pairs = [(a, b) if beats(a, b) else (b, a) for a, b in zip(level[::2], level[1::2])]
        losers[nodes : 2 * nodes] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    winner = level[0]
    while current[winner] is not None:
        string, _, place = current[winner]
        yield string, shares[winner], winner, place
        current[winner] = next(runs[winner], None)
        shares[winner] = current[winner][1] if current[winner] else 0
        node = (winner + width) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
