"""Emoji patterns derived from Unicode's ``Emoji`` property, which Java 17 regular expressions do not support."""

from functools import cache

import regex

REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"

# Unicode assigns emoji in its first two planes only.
_MAX_EMOJI_CODE_POINT = 0x1FFFF
# A cheap lookahead that rejects common letters before the long list of ranges is checked.
_EMOJI_PREFILTER = r"(?=[^\x00-\xA8\xAF-\x{203B}])"
_KEYCAP_END = r"(?<=[0-9#*]\x{FE0F}?)\x{20E3}"


@cache
def emoji_character_class() -> str:
    """Build a regex character class of standalone emoji code points.

    Digits, ``#``, ``*`` and regional indicators also have the ``Emoji`` property, but only form keycaps and flags.
    """
    non_ascii = "".join(map(chr, range(0x80, _MAX_EMOJI_CODE_POINT + 1)))
    runs = regex.findall(
        r"[\p{Emoji}--\p{Regional_Indicator}]+", non_ascii, flags=regex.VERSION1
    )
    return (
        "["
        + "".join(rf"\x{{{ord(run[0]):X}}}-\x{{{ord(run[-1]):X}}}" for run in runs)
        + "]"
    )


def any_emoji_pattern() -> str:
    """Return a regex that matches an emoji character, flag or keycap anywhere in a text."""
    return f"{_EMOJI_PREFILTER}(?:{emoji_character_class()}|{REGIONAL_INDICATOR}{{2}}|{_KEYCAP_END})"


def leading_emoji_pattern() -> str:
    """Return a regex that matches an emoji character at the start of a token."""
    return rf"\A{_EMOJI_PREFILTER}{emoji_character_class()}"
