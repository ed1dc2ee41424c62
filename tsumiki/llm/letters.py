"""Letters and numbers as the tokenizer libraries know them.

The libraries go by Unicode 16, while the ``regex`` module already knows later
letters and numbers. To the libraries those are symbols like any other.
"""

from __future__ import annotations

import re

import regex

#: Ranges of code points, in hexadecimal, that became letters or numbers after Unicode 16.
LATER_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F")
LATER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


def _members(ranges: str) -> str:
    """The ranges as the inside of a character class."""
    return "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in ranges.split())


_later = re.compile(f"[{_members(LATER_LETTERS + ' ' + LATER_NUMBERS)}]").search


class SplitPattern:
    """Finds the matches of a tokenizer's split pattern, with the libraries' letters and numbers."""

    def __init__(self, pattern: str):
        self._usual = regex.compile(pattern).findall
        exact = pattern.replace(r"\p{L}", rf"[\p{{L}}--[{_members(LATER_LETTERS)}]]")
        exact = exact.replace(r"\p{N}", rf"[\p{{N}}--[{_members(LATER_NUMBERS)}]]")
        self._exact = regex.compile(exact, regex.V1).findall

    def __call__(self, text: str) -> list[str]:
        # the exact pattern is slower, and few texts need it
        return self._usual(text) if text.isascii() or not _later(text) else self._exact(text)
