"""Integer functions with JVM semantics: truncating division and signed remainder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(a, b) -> Column:
    """Integer division truncated toward zero (``-7 div 3 = -2``), exact in 64 bits."""
    return F.call_function("div", _col(a), _col(b) if not isinstance(b, int) else F.lit(b))


def java_rem(a, b) -> Column:
    """Remainder with the sign of the dividend (``-7 rem 2 = -1``)."""
    return _col(a) % (_col(b) if not isinstance(b, int) else F.lit(b))


def parity_partition(key) -> Column:
    """Partition index 0 for even keys and 1 for odd keys, negative keys included."""
    return F.pmod(_col(key), F.lit(2)).cast("int")
