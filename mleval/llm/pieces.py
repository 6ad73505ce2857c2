"""Token ids of texts through a table of their distinct pieces."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Distinct pieces that a worker remembers; beyond, it forgets the rare ones.
MOST_PIECES = 800_000


class PieceTable(dict):
    """Encodes every distinct piece once and looks up the rest.

    `encode` turns a list of pieces into a list of id lists, and `most` is the
    number of pieces beyond which the table forgets rare ones."""

    def __init__(self, encode: Callable[[list], list], most: int = MOST_PIECES):
        self.encode, self.most, self.fresh = encode, most, []
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def __missing__(self, piece) -> int:
        self[piece] = number = len(self)
        self.fresh.append(piece)
        return number

    def forget_rare(self) -> None:
        """Keep the pieces that were used most, up to half of the limit and none
        that was used once. Their uses count half from then on."""
        often = np.flatnonzero(self.uses > 1)
        kept = np.sort(often[np.argsort(-self.uses[often], kind="stable")[: self.most // 2]])
        pieces, sizes = list(self), np.diff(self.ends)[kept]  # pieces are numbered in the order of the table
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.repeat(self.ends[kept] - ends[:-1], sizes) + np.arange(ends[-1])]
        self.ends, self.uses = ends, self.uses[kept] // 2
        self.clear()
        self.update((pieces[old], new) for new, old in enumerate(kept.tolist()))

    def encode_texts(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of pieces, and where each text starts;
        one more start marks the end."""
        if len(self) > self.most:
            self.forget_rare()
        borders = np.cumsum([0, *map(len, texts)])
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=borders[-1])
        if self.fresh:
            found = self.encode(self.fresh)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found])])
            self.fresh = []
        uses = np.bincount(numbers, minlength=len(self))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        out = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.ends[numbers] - out[:-1], sizes) + np.arange(out[-1])
        return self.ids[places], out[borders]
