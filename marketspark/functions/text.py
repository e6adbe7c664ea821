"""Column helpers for text, names and typed parsing of raw request fields.

All of them build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketspark.schema import MONEY

# Surrounding white space, Unicode-aware (tabs, newlines, no-break spaces...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind, not only spaces."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip(c) == "", F.lit(True))


def parse_int(c: Column | str) -> Column:
    """Trimmed text read as an integer; NULL when unparsable or out of range."""
    return strip(c).try_cast("int")


def parse_money(c: Column | str) -> Column:
    """Trimmed text read as a decimal number (exponents allowed), rounded half
    away from zero to cents; NULL when unparsable or too large.

    An amount below zero stays below zero: it is at most -0.01."""
    text = strip(c)
    cents = text.try_cast("decimal(38,2)").try_cast(MONEY)
    return F.when((cents == 0) & (text.try_cast("double") < 0), F.lit("-0.01").cast(MONEY)).otherwise(cents)


def full_name(first: Column | str = "firstname", last: Column | str = "lastname") -> Column:
    """firstname + ' ' + lastname, as stored."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def short_name(first: Column | str = "firstname", last: Column | str = "lastname") -> Column:
    """'First L.' or the first name alone when the last name is empty."""
    first, last = col_of(first), col_of(last)
    return F.when(last == "", first).otherwise(F.concat(first, F.lit(" "), F.substring(last, 1, 1), F.lit(".")))


def contains(c: Column | str, q: str) -> Column:
    """Whether q occurs in the text, whatever the case of either; false for NULL.

    Both sides go to lower and then upper case, as letters such as the dotless i
    have no lower case of their own to meet in."""
    folded, pattern = (F.upper(F.lower(x)) for x in (col_of(c), F.lit(contains_pattern(q))))
    return F.coalesce(F.like(folded, pattern), F.lit(False))


def contains_pattern(q: str) -> str:
    """A LIKE pattern for 'q occurs anywhere'; % and _ in q stay wildcards,
    a backslash is matched literally."""
    return "%" + q.replace("\\", "\\\\") + "%"


def money(c: Column | str) -> Column:
    return col_of(c).cast(MONEY)
