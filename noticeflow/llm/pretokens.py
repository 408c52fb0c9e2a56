"""Cutting texts into pieces that a byte-level BPE tokenizer treats separately.

A byte-level BPE tokenizer first splits a text by a pattern (`SPLIT`) and then
merges bytes inside each match. A match never runs from a visible character
into a following blank, so a text may be cut in front of its blanks and each
distinct piece encoded once. `str.split` does that cut, far faster than the
pattern does; texts in which a blank has white space on both sides, or ends a
run of white space that ends the text, are left whole, because there the
pattern looks across the cut.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The blank stands first, as the search then passes over everything else quickly.
_NEEDS_WHOLE = re.compile(r" (?=\s|$)(?<=\s )")

T = TypeVar("T")


def pieces(text: str) -> list[str]:
    """The parts of text whose encodings, put together, encode text. All but the
    first have had a blank in front, which is left out here."""
    return [text] if _NEEDS_WHOLE.search(text) else text.split(" ")


class PieceCache(Generic[T]):
    """Values of pieces, worked out once per distinct piece of a batch of texts.

    encode(list of texts) gives their values in order. At most `limit` values
    are kept between batches, which bounds a task's memory; the distinct pieces
    of one batch are always held together. Long pieces are not kept.
    """

    KEEP_CHARS = 64

    def __init__(self, encode: Callable[[list[str]], Iterable[T]], limit: int = 1_000_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        # Pieces after a blank, without it, to the places of their values. A new piece gets the next place when it is looked up.
        self._places: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self._values: list[T | None] = []

    def values(self, texts: Iterable[str | None]) -> Iterable[list[T]]:
        """For each text, the values of its pieces; a null text has none."""
        if len(self._values) > self._limit:
            self._forget()
        places, known = self._places, self._values
        kept = len(places)
        try:
            heads, rest = [], []
            for text in texts:
                parts = iter(pieces(text) if text else [])
                heads.append(next(parts, None))
                rest.append(list(map(places.__getitem__, parts)))
            new = list(itertools.islice(places, kept, None))
            known.extend(value for _, value in zip(new, self._encode([" " + p for p in new]), strict=True))
        except BaseException:
            self._forget()  # some places have no value
            raise
        first = list({h for h in heads if h is not None})
        head = dict(zip(first, self._encode(first), strict=True))
        for h, after in zip(heads, rest):
            yield [head[h], *map(known.__getitem__, after)] if h is not None else []
        for p in new:
            if len(p) > self.KEEP_CHARS:
                known[places.pop(p)] = None
