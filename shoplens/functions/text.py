"""Text keys that ignore case, spacing and Unicode form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space: Unicode White_Space plus the four information
# separators U+001C..U+001F, which text splitting also treats as spaces.
WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def nfkc(c: Column) -> Column:
    """Unicode NFKC form, computed in the JVM by ICU (bundled with Spark)."""
    return F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"),
                           F.lit("compose"), c, F.lit(True))


def title_key(c: str | Column) -> Column:
    """Comparison key of a title.

    NFKC form, full lower case, leading and trailing white space removed and
    every inner run of white space (line breaks included) turned into one
    space. Built from JVM expressions, so no Python worker is involved.
    """
    text = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(F.lower(nfkc(text)), WHITE_SPACE_RUN, " ")
    return F.when(text.isNotNull(), F.trim(collapsed))
