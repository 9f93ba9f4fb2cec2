"""Product codes and display names built from ids and attribute names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ids below this keep the short code format 'A<id>BCDEFG' cut to 7 characters.
SHORT_CODE_LIMIT = 1_000_000


def product_code(id_col: Column) -> Column:
    """'A' || id || 'BCDEFG' cut to 7 characters below one million; otherwise 'B'
    followed by the id in upper-case base 36, left-padded with '0' to 8 digits."""
    short = F.substring(F.concat(F.lit("A"), id_col.cast("string"), F.lit("BCDEFG")), 1, 7)
    long_ = F.concat(F.lit("B"), F.lpad(F.upper(F.conv(id_col.cast("string"), 10, 36)), 8, "0"))
    return F.when(id_col < SHORT_CODE_LIMIT, short).otherwise(long_)


def display_name(type_name: Column, colour_name: Column) -> Column:
    """'<type> <colour>'; a missing part contributes '' and the space stays."""
    return F.concat(F.coalesce(type_name, F.lit("")), F.lit(" "), F.coalesce(colour_name, F.lit("")))
