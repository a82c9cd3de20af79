"""Text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII, Unicode spaces and the four
# information separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_text(c) -> Column:
    """Null becomes empty; leading and trailing white space is removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.coalesce(col, F.lit("")), _EDGE_SPACE, "")
