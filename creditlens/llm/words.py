"""Splitting long UTF-8 texts into words a window at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[ \t-\r]")
WINDOW = 1 << 20


def word_windows(text: bytes, size: int = WINDOW) -> Iterator[list[bytes]]:
    """The words of ``text``, separated by ASCII white space, from about ``size`` bytes at
    a time, so that a long text's words are never held all at once."""
    start = 0
    while len(text) - start > size and (space := SPACE.search(text, start + size)):
        yield text[start:space.start()].split()
        start = space.end()
    yield text[start:].split()
