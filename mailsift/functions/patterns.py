r"""Character classes for Java regular expressions.

Java's built-in \s, \w and \d match only ASCII, but emails often contain non-breaking spaces and accents.

The ASCII classes enumerate their characters because Java compiles an explicit list to a bitset.
A class with multiple ranges compiles to a predicate chain, which is ten times slower on a busy executor.
"""

import string

SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"
DIGIT = r"\p{Nd}"

ASCII_ALNUM_CHARS = string.ascii_letters + string.digits


def negative_lookbehind(pattern: str) -> str:
    """Build a negative lookbehind that steps back by Unicode code points.

    Java steps by UTF-16 code units unless the pattern contains a supplementary character, so one is
    appended with a {0} quantifier.
    """
    return f"(?<!{pattern}\U00010000{{0}})"


def escape_regex(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regex."""
    return "".join(
        char if char in ASCII_ALNUM_CHARS else rf"\x{{{ord(char):x}}}" for char in text
    )
