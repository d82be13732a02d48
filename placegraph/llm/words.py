"""Helpers for Python workers that score or encode text word by word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import AnyStr


class WordCache:
    """Remembers what ``compute`` (list of words to list of results) gave for each word.

    Natural text repeats its words, so most lookups find a result. Half of the ``most``
    entries hold the words seen last; when that half is full it replaces the other one, so
    words in use stay and rare ones go. That bounds memory and never changes a result. Words
    longer than ``longest`` are computed each time.
    """

    def __init__(self, compute: Callable[[list[str]], list], most: int = 500_000, longest: int = 48):
        self.compute, self.most, self.longest = compute, most, longest
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def results(self, words: list[str]) -> list:
        """The result of each word, in order."""
        recent, older = self.recent, self.older
        absent = set(words).difference(recent)
        if not absent:
            return list(map(recent.__getitem__, words))
        fresh = {w: older[w] for w in absent if w in older}
        unknown = [w for w in absent if w not in fresh]
        if unknown:
            fresh.update(zip(unknown, self.compute(unknown)))
        found = [fresh[w] if w in fresh else recent[w] for w in words]
        if len(recent) + len(fresh) > self.most // 2:
            self.older, self.recent = recent, {}
        self.recent.update((w, r) for w, r in fresh.items() if len(w) <= self.longest)
        return found


def in_groups(texts: Iterable[str], characters: int = 1 << 21) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``characters``, which bounds the memory of one step."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def slices(text: AnyStr, gap: re.Pattern[AnyStr], size: int = 1 << 20) -> Iterator[AnyStr]:
    """Consecutive pieces of a text, each of at least ``size`` and cut where ``gap`` matches next.

    Where ``gap`` is what separates words, no word is cut, and lists of words stay short.
    """
    start = 0
    while start < len(text):
        found = gap.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end
