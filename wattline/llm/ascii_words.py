"""Words as runs of ASCII letters, digits and all non-ASCII characters, with only A-Z lower-cased."""

from __future__ import annotations

# Every other ASCII character parts words; bytes of 128 and more belong to non-ASCII characters.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def ascii_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(_LETTERS).split()
