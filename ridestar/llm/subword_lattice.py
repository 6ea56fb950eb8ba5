"""Probability of a word over all its segmentations into subword pieces."""

from __future__ import annotations

import math

import numpy as np
from sentencepiece import SentencePieceProcessor

#: Marks the beginning of a word in the pieces.
BEGIN = "▁"


class Pieces:
    """The pieces of a public subword vocabulary, and how texts use them."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.size = self.processor.get_piece_size()

    def counts(self, words: list[str], weights: list[int]) -> np.ndarray:
        """How often each piece occurs when the words are written so many times."""
        ids = self.processor.encode(words, num_threads=1)
        sizes = [len(i) for i in ids]
        flat = np.fromiter((i for word in ids for i in word), np.int64, sum(sizes))
        return np.bincount(flat, np.repeat(weights, sizes), self.size)

    def lattice(self, counts: np.ndarray, words: int) -> Lattice:
        """Lattice with the pieces' scores for these counts, in a text of so many words."""
        total = counts.sum() + self.size + words + 1
        scores = np.log((counts + 1) / total).tolist()
        names = {self.processor.id_to_piece(i): score for i, score in enumerate(scores)}
        single = [names[f"<0x{byte:02X}>"] for byte in range(256)]
        return Lattice(names, single, math.log((words + 1) / total))


#: Stands for a string that only ends a piece; scores are never above zero.
ONLY_ENDS = 1.0


class Lattice:
    """Unigram scores (natural logarithms) of pieces, of single bytes, and of the end of a word."""

    def __init__(self, pieces: dict[str, float], single_bytes: list[float], stop: float):
        self.known = {name[k:]: ONLY_ENDS for name in pieces for k in range(1, len(name))} | pieces
        self.single_bytes, self.stop = single_bytes, stop
        self.text, self.reached = "", [0.0]

    def score(self, word: str) -> float:
        """Log probability of the word: the sum over all segmentations.

        Forward recursion: a beginning of the word is reached from each shorter one by
        the piece between them.  A character that is no piece is reached by its bytes.
        What the word before began with too is not worked out again, so words are best
        scored in alphabetical order.
        """
        text, get = BEGIN + word, self.known.get
        same = 0
        for a, b in zip(text, self.text):
            if a != b:
                break
            same += 1
        reached = self.reached[: same + 1]
        for stop in range(same + 1, len(text) + 1):
            ways = []
            for start in range(stop - 1, -1, -1):
                piece = get(text[start:stop])
                if piece is None:
                    break
                if piece <= 0:
                    ways.append(reached[start] + piece)
            if get(text[stop - 1], ONLY_ENDS) > 0:
                ways.append(reached[-1] + sum(self.single_bytes[b] for b in text[stop - 1].encode()))
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + math.log(sum([math.exp(w - best) for w in ways])))
        self.text, self.reached = text, reached
        return reached[-1] + self.stop
