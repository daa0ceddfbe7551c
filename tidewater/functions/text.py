"""Column expressions for tokenizing text. All stay JVM-side (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word under the whitespace rule: a maximal run of characters other than space,
#: tab, line feed, carriage return and form feed (the separators of a Java
#: StringTokenizer). Empty tokens never occur.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

#: A word under the Unicode rule: a run of characters that are not Unicode white space
#: (as Python's ``str.split()`` with no argument).
UNICODE_TOKEN = r"(?U)[^\s\x1c-\x1f]+"

#: Byte-order mark that some text files start with.
BOM = "\ufeff"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: str | Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.regexp_replace(_col(c), "^" + BOM, "")


def strip_line_end(c: str | Column) -> Column:
    """Drop one trailing line feed (as a message that was sent with its newline)."""
    return F.regexp_replace(_col(c), r"\n\z", "")


def tokens(c: str | Column, mode: str = "whitespace") -> Column:
    """Array of tokens of a text column.

    ``whitespace``: runs of non-separators (space, tab, LF, CR, FF), no empty tokens.
    ``unicode``: runs of non-white-space in the Unicode sense, no empty tokens.
    ``space``: split on the single character U+0020; every piece is a token, so an
    empty line gives one empty token and doubled spaces give empty tokens.
    """
    col = _col(c)
    if mode == "whitespace":
        return F.regexp_extract_all(col, F.lit(WHITESPACE_TOKEN), 0)
    if mode == "unicode":
        return F.regexp_extract_all(col, F.lit(UNICODE_TOKEN), 0)
    if mode == "space":
        return F.split(col, " ", -1)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def first_letter(word: str | Column) -> Column:
    """Lower-cased first character of a token when it is a Unicode letter, else null."""
    w = _col(word)
    first = F.substring(w, 1, 1)
    return F.when(first.rlike(r"^\p{L}$"), F.substring(F.lower(first), 1, 1))


def starts_with_letter(word: str | Column) -> Column:
    """True when the first character of the token is a Unicode letter (any script)."""
    return _col(word).rlike(r"^\p{L}")
