"""Exact merge-type encoding of words by backtracking instead of merging.

The longest vocabulary entries at each position come from one Aho-Corasick pass. The encoder takes
the longest entry that agrees with the one before it and steps back when none does. Two neighbours
agree if merging their joined text yields the same two again; a result in which all neighbours
agree is the one that merging gives. A bitfield keeps the positions that failed, so none is tried
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick

_PAIRS_KEPT = 400_000


class Backtracker:
    """``entries`` maps each vocabulary string to its id; ``rank(joined)`` is lower for earlier merges.

    ``rank`` gets the two sides of a possible merge and returns None if they never merge.
    ``symbols`` splits a text into what merging starts from: its characters, unless told otherwise.
    """

    def __init__(
        self,
        entries: dict[str, int],
        rank: Callable[[str, str], object | None],
        symbols: Callable[[str], list[str]] = list,
    ):
        self.ids, self.rank, self.symbols = entries, rank, symbols
        self.matches = ahocorasick.Automaton()
        for text in entries:
            self.matches.add_word(text, text)
        self.matches.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: Sequence[str]) -> list[str]:
        """Merge neighbours, best rank first and leftmost on ties, until none can be merged."""
        out = list(symbols)
        while len(out) > 1:
            best = None
            for i in range(len(out) - 1):
                r = self.rank(out[i], out[i + 1])
                if r is not None and (best is None or r < best[0]):
                    best = r, i
            if best is None:
                break
            i = best[1]
            out[i : i + 2] = [out[i] + out[i + 1]]
        return out

    def agree(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two entries yields these two again."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= _PAIRS_KEPT:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(self.symbols(left + right)) == [left, right]
        return known

    def encode(self, word: str) -> list[str] | None:
        """The entries that merging ``word`` gives, or None if no sequence of entries covers it."""
        at: list[list[str]] = [[] for _ in word]
        for end, text in self.matches.iter(word):
            at[end + 1 - len(text)].append(text)  # shorter entries end earlier, so come first
        failed, n = 0, len(word)
        out: list[str] = []
        tried: list[int] = []  # per entry in out, how many of the position's matches are left
        start, left = 0, len(at[0]) if word else 0
        while start < n:
            while left:
                left -= 1
                text = at[start][left]
                if not failed >> (start + len(text)) & 1 and (not out or self.agree(out[-1], text)):
                    out.append(text)
                    tried.append(left)
                    start += len(text)
                    left = len(at[start]) if start < n else 0
                    break
            else:
                if not out:
                    return None
                failed |= 1 << start
                start -= len(out.pop())
                left = tried.pop()
        return out
