"""Free-text yes/no flags to booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as true and as false, compared after lower-casing, untrimmed.
TRUE_TOKENS = ("yes", "true", "1", "y")
FALSE_TOKENS = ("no", "false", "0", "n")


def to_flag(col: Column, true_tokens=TRUE_TOKENS, false_tokens=FALSE_TOKENS) -> Column:
    """Map a text flag to true/false; any other text (or null) gives null.

    Spark's own boolean cast is not used: it trims and accepts ``t``/``f``,
    which must stay unreadable here.
    """
    low = F.lower(col)
    return (
        F.when(low.isin(*true_tokens), F.lit(True))
        .when(low.isin(*false_tokens), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
