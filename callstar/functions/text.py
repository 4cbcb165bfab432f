"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that CSV readers treat as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower the rest.

    ``initcap`` starts words only after white space; here any non-letter
    starts a new word, so ``video-call`` becomes ``Video-Call`` and ``3g``
    becomes ``3G``.  The text is split into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(col, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")
