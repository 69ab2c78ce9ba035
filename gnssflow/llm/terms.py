"""Terms of whole texts: maximal runs of some characters, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20


def separators(*ranges: tuple[int, int]) -> bytes:
    """A translation table that blanks the ASCII codes in ``ranges`` and lower-cases A-Z."""
    blank = {code for first, last in ranges for code in range(first, last + 1)}
    return bytes(32 if code in blank else code + 32 if 65 <= code <= 90 else code for code in range(256))


#: Letters and everything beyond ASCII make terms; digits do so in the second table only.
LETTERS = separators((0, 64), (91, 96), (123, 127))
LETTERS_AND_DIGITS = separators((0, 47), (58, 64), (91, 96), (123, 127))


def term_lists(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that cover about a megabyte of text each.

    A text is cut only between terms.  Null and empty texts have none.
    """
    rest = (text or b"").translate(table)
    first = 0
    while len(rest) - first > PIECE_BYTES:
        last = rest.find(b" ", first + PIECE_BYTES)
        if last < 0:
            break
        yield rest[first:last].split()
        first = last
    yield rest[first:].split()
