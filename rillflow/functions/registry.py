"""User-defined functions registered for SQL: a scalar hash, a lateral table function and a mean aggregate.

The scalar function and the aggregate's result step are SQL functions, so they
run JVM-side inside generated code.  The table function is a Python UDTF for
lateral joins; the native equivalent (``explode`` over a JVM-style split) is
:func:`split_pieces` for hot paths.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rillflow.functions.text import java_split, utf16_length

# The 32-bit string hash h = h*31 + unit over the UTF-16 units of s, times factor, wrapped
# to the signed 32-bit range; units are read as 4 hex digits of the UTF-16BE encoding.
_HASH_BODY = """
CAST(pmod(
  pmod(aggregate(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '.{4}', 0), CAST(0 AS BIGINT),
                 (h, u) -> pmod(h * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296))
       * CAST(factor AS BIGINT), 4294967296) + 2147483648, 4294967296) - 2147483648 AS INT)
"""


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> str:
    """Register ``name(s STRING, factor INT DEFAULT 5) -> INT`` as a temporary SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT DEFAULT 5) RETURNS INT RETURN {_HASH_BODY}"
    )
    return name


def _java_split_py(text: str, pattern: re.Pattern) -> list[str]:
    if text == "":
        return [""]
    pieces = pattern.split(text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@udtf(returnType="word string, length int")
class SplitPieces:
    """Split a string at a regular expression into (word, UTF-16 length) rows.

    Trailing empty pieces are dropped; a string with no pieces gives no rows.
    """

    def __init__(self):
        self._patterns: dict[str, re.Pattern] = {}

    def eval(self, text: str, separator: str = "_"):
        if text is None:
            return
        pattern = self._patterns.get(separator)
        if pattern is None:
            pattern = self._patterns[separator] = re.compile(separator)
        for piece in _java_split_py(text, pattern):
            yield piece, len(piece.encode("utf-16-le")) // 2


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> str:
    """Register the table function for ``FROM t, LATERAL name(col, sep)`` in SQL."""
    spark.udtf.register(name, SplitPieces)
    return name


def split_pieces(df: DataFrame, col: str, separator: str = "_") -> DataFrame:
    """Native form of the table function: one row per piece with its UTF-16 length."""
    exploded = df.withColumn("word", F.explode(java_split(col, separator)))
    return exploded.withColumn("length", utf16_length("word"))


def register_mean_aggregate(spark: SparkSession, name: str = "mean_of") -> str:
    """Register the result step of a (sum, count) mean accumulator: ``name(sum, count) -> DOUBLE``.

    The accumulator itself is Spark's ``sum`` and ``count`` buffer, so the
    aggregate runs with partial (map-side) aggregation in batch and keeps its
    running (sum, count) in the state store on a stream:
    ``SELECT id, mean_of(sum(x), count(x)) FROM t GROUP BY id``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(total DOUBLE, n BIGINT) RETURNS DOUBLE "
        "RETURN IF(n = 0, CAST(NULL AS DOUBLE), total / n)"
    )
    return name


def mean_of(total: Column, n: Column) -> Column:
    """Column form of the mean result step."""
    return F.when(n != 0, total / n)
