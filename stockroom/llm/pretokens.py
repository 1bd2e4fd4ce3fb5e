"""Splitting of text into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import re

import regex

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for Latin-1 texts, where the classes are short enough for the faster standard module.
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBER = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACE = r"\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                 rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_any_script = regex.compile(PATTERN).findall
_latin = re.compile(LATIN_PATTERN).findall


def is_latin1(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def pretokens(text: str) -> list[str]:
    """The pieces of ``text`` in order; together they are the whole text."""
    return _latin(text) if is_latin1(text) else _any_script(text)
