"""Splitting texts where a byte-level tokenizer always splits them too.

No token of a byte-level vocabulary joins a character that is not white space
with white space after it. A text may therefore be cut at every such place,
and the tokens of the parts are the tokens of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Characters with Unicode's White_Space property, as a character class.
SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_DOUBLE = re.compile(f"[{SPACE}][{SPACE}]")
_CUT = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")


def segments(text: str, size: int = 1_000_000) -> Iterator[str]:
    """Parts of a long text of about ``size`` characters, cut at safe places."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def pieces(text: str) -> list[str]:
    """The smallest safe parts: mostly a word with the white space before it."""
    if _DOUBLE.search(text) or "\0" in text:
        return _PIECE.findall(text)
    # Without double white space, every space and line feed is a safe place.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
