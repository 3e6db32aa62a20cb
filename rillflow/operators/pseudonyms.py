"""Replace identifying values by tokens that still link equal values."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf


def with_tokens(df: DataFrame, columns: dict[str, str], secret: str) -> DataFrame:
    """Replace the columns named by the keys of ``columns`` by tokens under the names given as values.

    A token is the value's keyed SHA-256 hash (HMAC) in 64 hexadecimal digits; null stays null. Without ``secret``
    nobody can find a value by hashing all possible ones. The secret travels inside the function that Spark sends to its
    workers and so appears in no plan, unlike a literal of a SQL expression.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    def renamed(name: str) -> Column:
        return token(df[name]).alias(columns[name]) if name in columns else df[name]

    return df.select(*[renamed(name) for name in df.columns])
