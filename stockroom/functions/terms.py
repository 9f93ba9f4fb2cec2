"""Splitting text into search terms.

A term is a maximal run of Unicode letters and decimal digits, lower-cased by
Unicode rules.  No stemming, stop words or accent folding is applied, so 'ё' stays
distinct from 'е'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def terms(text: Column) -> Column:
    """Array of the terms of ``text`` in order (NULL text gives NULL)."""
    # Small letters come last: 'İ' turns into a letter and a mark, which would end the term.
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda term: F.lower(term))
