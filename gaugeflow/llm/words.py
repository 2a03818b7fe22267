"""Words of a text, as bytes: runs of digits, of letters a to z in either case, and of characters beyond ASCII."""

from __future__ import annotations

import re

# In UTF-8 every byte of a character beyond ASCII is 0x80 or more, and bytes.lower() changes A to Z only.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: bytes | None) -> list[bytes]:
    """The words in order, with A to Z in lower case; none for null."""
    return WORD.findall((text or b"").lower())
