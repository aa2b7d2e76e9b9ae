"""Text expressions over columns: blank tests, strict number parsing, line splits.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(col: Column | str) -> Column:
    """Bytes to text (UTF-8); null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or holds only characters U+0000 to U+0020.

    This is the blank test of ``trim().isEmpty()`` on the JVM; Spark's own
    ``trim`` removes only spaces, so a character class is used instead.
    Non-breaking and other Unicode spaces are not blank.
    """
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike("[^\\x00-\\x20]")


@functools.cache
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit.

    Built from the Unicode database by rule, so digits of any script parse.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by ASCII digits."""
    src, dst = _decimal_digit_map()
    return F.translate(col, src, dst)


def strict_long(col: Column) -> Column:
    """Parse text as a signed 64-bit integer, strictly; null when it does not parse.

    Accepted: an optional ``+`` or ``-`` followed by one or more decimal digits
    of any script, nothing else (no spaces, no fraction), within the signed
    64-bit range. ``try_cast`` alone would accept surrounding spaces, hence the
    pattern check before it; both sit in one expression so no reordering of
    predicates can evaluate the cast on unchecked text.
    """
    norm = ascii_digits(col)
    return F.when(norm.rlike("\\A[+-]?[0-9]+\\z"), norm.try_cast("bigint"))


def split_dash_record(line: Column) -> tuple[Column, Column, Column]:
    """Split a ``key-value`` line the way ``String.split("-")`` does on the JVM.

    Returns ``(ok, key, value)``. Trailing empty pieces are dropped; two or
    more pieces give key = piece 0 and value = piece 1 (later pieces are
    lost); one piece gives a null key; a line of only dashes leaves no piece
    and ``ok`` is false.
    """
    stripped = F.regexp_replace(line, "-+\\z", "")
    parts = F.split(stripped, "-", -1)
    ok = F.length(stripped) > 0
    many = F.size(parts) >= 2
    key = F.when(ok & many, F.get(parts, 0))
    value = F.when(ok & many, F.get(parts, 1)).when(ok, stripped)
    return ok, key, value


def split_first(line: Column, delimiter: str) -> tuple[Column, Column]:
    """Split at the first delimiter, keeping later ones in the value.

    Returns ``(key, value)``; without the delimiter the key is null and the
    value is the whole line.
    """
    pos = F.instr(line, delimiter)
    key = F.when(pos > 0, F.substring_index(line, delimiter, 1))
    value = F.when(pos > 0, line.substr(pos + len(delimiter), F.lit(2147483647))).otherwise(line)
    return key, value


def suffix_after_first(col: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``; null when it is absent."""
    pos = F.instr(col, marker)
    return F.when(pos > 0, col.substr(pos + len(marker), F.lit(2147483647)))
