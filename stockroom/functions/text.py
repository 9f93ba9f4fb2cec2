"""Text expressions with the semantics the shop's loaders rely on.

All are Column expressions evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_concat(*cols: Column | str) -> Column:
    """Concatenate as text, skipping NULL arguments (a NULL never nulls the result)."""
    return F.concat_ws("", *[F.col(c) if isinstance(c, str) else c for c in cols])


def text_substring(s: Column, start: int, n: int) -> Column:
    """1-based substring of ``n`` characters; a start of 0 yields ``n - 1`` characters."""
    if start <= 0:
        return F.substring(s, 1, max(n + start - 1, 0))
    return F.substring(s, start, n)


def first_space(s: Column) -> Column:
    """1-based character position of the first space, 0 when there is none."""
    return F.instr(s, " ")


def split_full_name(fullname: Column) -> tuple[Column, Column]:
    """(firstname, lastname) split at the first space, as the shop's loader does.

    firstname is the text before the space ('' when there is none) and holds the
    surname; lastname is everything after it, or the whole name when there is no
    space.  Nothing is trimmed and positions count characters, not bytes.
    """
    p = first_space(fullname)
    first = F.when(p > 0, F.substr(fullname, F.lit(1), p - 1)).otherwise(F.lit(""))
    last = F.when(p > 0, F.substr(fullname, p + 1)).otherwise(fullname)
    return first, last


def email_key(email: Column) -> Column:
    """Email compared without edge spaces and letter case (Unicode lower-casing)."""
    return F.lower(F.trim(email))


def key_text(*cols: str) -> Column:
    """Key values as text joined by '|': decimal digits, YYYY-MM-DD dates, NULL as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
