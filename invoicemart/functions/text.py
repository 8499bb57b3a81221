"""Text normalisation: Unicode-aware trimming and punctuation-aware title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written as a regex character-class body that both
# Java regex and RE2 read the same way.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Characters after which a new word starts in title case (besides whitespace).
# An apostrophe is deliberately absent: "KID'S" becomes "Kid's".
WORD_BREAKS = r"[]{}()/|\<>!?@" + '"' + r"^#$&~_,.:;*%+-"


# The same Unicode White_Space characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _class_body(chars: str) -> str:
    return "".join("\\" + c if c in "[]\\^-" else c for c in chars)


# Any character after which a word starts, except the plain space.
BREAK_CLASS = f"[{WHITESPACE_CLASS.replace(' ', '')}{_class_body(WORD_BREAKS)}]"


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces, ...)."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning of the text or after whitespace or a break
    character, so ``T-LIGHT`` gives ``T-Light`` and ``KID'S 50CM`` gives ``Kid's 50cm``.
    NULL stays NULL and the empty string stays empty.

    Spark's ``initcap`` starts words only after a plain space. Text containing other
    break characters gets a space inserted after each of them, is passed through
    ``initcap``, and loses exactly those inserted spaces again; text without them goes
    straight to ``initcap``. Both paths are built-in expressions.
    """
    spaced = F.regexp_replace(col, f"({BREAK_CLASS})", "$1 ")
    restored = F.regexp_replace(F.initcap(spaced), f"({BREAK_CLASS}) ", "$1")
    return F.when(col.rlike(BREAK_CLASS), restored).otherwise(F.initcap(col))
