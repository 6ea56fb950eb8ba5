"""Byte-pair tokenization as a deterministic automaton over tokens.

The automaton starts with one state and an arc for every base symbol.  Merges are
then added in order, each as a small gadget.  For a merge of ``a`` and ``b`` into
``c``: wherever ``a`` may be read, so may ``c``; after ``c`` may come what may come
after ``b``; and ``b`` may no longer follow ``a``.  The arcs of a token all lead to
one state, so a state is named by the last token read.  A sequence of tokens is the
tokenization of its text exactly if the automaton reads it.

Written out, the arcs would fill a table of vocabulary size squared.  The gadgets
are kept instead, and an arc is worked out from them when first needed and then
looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from ridestar.llm.common import Memo


class MergeAutomaton:
    """Reads words as the tokens that the merges make of them.

    ``vocabulary`` maps token strings to ids, ``merges`` lists pairs of token
    strings in order, and ``end`` is the mark that the last symbol of a word
    carries in the vocabulary.
    """

    #: Letters by which the lengths of possible tokens are looked up.
    HEAD = 4
    #: Beyond any token id; a pair of tokens is looked up as one number, which is faster than a tuple.
    FACTOR = 1 << 32

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], end: str = ""):
        self.vocabulary, self.end = vocabulary, end
        self.short = tuple(range(self.HEAD - 1, 0, -1))
        lengths: dict[str, set[int]] = {}
        for token in vocabulary:
            if len(token) >= self.HEAD and not (end and token.endswith(end)):
                lengths.setdefault(token[: self.HEAD], set()).add(len(token))
        self.lengths = {head: (*sorted(found, reverse=True), *self.short) for head, found in lengths.items()}
        self.gadgets: dict[int, tuple[int, int, int]] = {}  # merged token: its place in the order, and its parts
        self.order: dict[tuple[int, int], int] = {}
        for place, (left, right) in enumerate(merges):
            a, b = vocabulary[left], vocabulary[right]
            self.order[a, b] = place
            self.gadgets[vocabulary[left + right]] = (place, a, b)
        self.readable = Memo(self._readable)
        self.arcs = Memo(self._arc)

    def _readable(self, token: int) -> bool:
        """Whether the token's own text is tokenized as just the token."""
        if token not in self.gadgets:
            return True
        place, a, b = self.gadgets[token]
        return self.readable[a] and self.readable[b] and self._follows(a, b, place)

    def _arc(self, pair: int) -> bool:
        """Whether the second token of a pair, written as one number, may follow the first."""
        a, b = divmod(pair, self.FACTOR)
        return self.readable[b] and self._follows(a, b, len(self.order))

    def _follows(self, a: int, b: int, before: int) -> bool:
        """Whether ``b`` may follow ``a`` in the automaton of the first ``before`` merges."""
        base = (-1, 0, 0)
        while True:
            if self.order.get((a, b), before) < before:
                return False
            of_a, of_b = self.gadgets.get(a, base), self.gadgets.get(b, base)
            if of_a[0] < 0 and of_b[0] < 0:
                return True
            if of_a[0] > of_b[0]:  # the younger token took over its arcs when it was made
                before, a = of_a[0], of_a[2]
            else:
                before, b = of_b[0] + 1, of_b[1]

    def tokens(self, word: str) -> list[int]:
        """Ids of the word's tokens.

        Follows the arc of the longest token first and steps back where none leads
        on.  Only one path reads a given beginning of the word, so a place that was
        left once is never tried again.
        """
        size, head, token_of, end = len(word), self.HEAD, self.vocabulary.get, self.end
        lengths, short, arcs, readable = self.lengths.get, self.short, self.arcs, self.readable
        found: list[int] = []
        begins: list[int] = []
        left: set[int] = set()
        at, before = 0, size + 1  # the next token begins at the one and stops before the other
        last, factor = 0, self.FACTOR
        while at < size:
            if before > size:
                token = token_of(word[at:] + end)
                if token is not None and (arcs[last + token] if at else readable[token]):
                    found.append(token)
                    break
                before = size
            for length in lengths(word[at : at + head], short):
                stop = at + length
                if stop < before and stop not in left:
                    token = token_of(word[at:stop])
                    if token is not None and (arcs[last + token] if at else readable[token]):
                        found.append(token)
                        begins.append(at)
                        at, before, last = stop, size + 1, token * factor
                        break
            else:
                if not found:
                    raise ValueError(f"no tokens for {word!r}")
                left.add(at)
                found.pop()
                at, before, last = begins.pop(), at, found[-1] * factor if found else 0
        return found
