"""String functions: JVM-style split, trim, UTF-16 length, 32-bit hash and number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\s"          # one of space, tab, LF, VT, FF, CR (Java's \s)
NON_WORD_RUN = r"\W+"       # a run of characters outside A-Z, a-z, 0-9 and underscore
# Characters up to U+0020, the set a JVM-style trim removes from both ends.
# The look-behind lets only the start of a run begin a match, which keeps long runs linear.
_TRIM_EDGES = r"^[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z"
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT32 = 4294967296  # 2**32


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A separator that is one character class or one literal character, optionally repeated.
_SIMPLE_SEPARATOR = re.compile(r"^(\\[sSwWdD]|\[[^\]]+\]|[^\\\[\]().*+?|^${}])\+?$")


def java_split(s, regex: str) -> Column:
    """Split ``s`` at every match of ``regex``, dropping trailing empty pieces.

    Leading and inner empty pieces stay, ``''`` gives ``['']`` and a string made only
    of separators gives ``[]``.  Spark's own ``split`` keeps trailing empty pieces.
    For a one-class separator the trailing separators are stripped before
    splitting (all inside generated code); any other regex cuts the split result
    after its last non-empty piece.
    """
    s = _col(s)
    if _SIMPLE_SEPARATOR.match(regex):
        one = regex if len(regex) == 1 else regex.removesuffix("+")
        stripped = F.regexp_replace(s, f"(?<!{one}){one}++\\z", "")
        return (
            F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, regex))
        )
    parts = F.split(s, regex)
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last))


def java_trim(s) -> Column:
    """Remove characters up to U+0020 from both ends (tabs go, a no-break space stays)."""
    return F.regexp_replace(_col(s), _TRIM_EDGES, "")


def utf16_length(s) -> Column:
    """Length in UTF-16 code units: characters beyond U+FFFF count as two."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def wrap_int32(x) -> Column:
    """Map a non-negative or negative 64-bit value onto the signed 32-bit range by wrapping."""
    u = F.pmod(_col(x), F.lit(_INT32))
    return F.when(u >= 2147483648, u - _INT32).otherwise(u).cast("int")


def java_hash32(s, factor: int = 1) -> Column:
    """The 32-bit string hash ``h = h*31 + unit`` over UTF-16 units, times ``factor``, wrapping.

    The units are extracted once as 4-hex-digit groups of the UTF-16BE encoding,
    so the fold's lambda only touches its own element (linear in the length); the
    fold keeps ``h`` in ``[0, 2**32)`` as a BIGINT and maps to the signed range.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(s), "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_INT32)),
    )
    if factor == 1:
        return wrap_int32(folded)
    return wrap_int32(F.pmod(folded * F.lit(factor).cast("bigint"), F.lit(_INT32)))


def strict_long(s) -> Column:
    """Base-10 integer text to BIGINT; null when the text is not an optional minus and digits."""
    s = _col(s)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def strict_double(s) -> Column:
    """Decimal number text to DOUBLE; null when the text is not a plain decimal number."""
    s = _col(s)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def decimal_text(x) -> Column:
    """A double in shortest decimal form with at least one fractional digit (35.8, 25.0, 0.0001, 10000000.0).

    Numbers that need more than 20 digits before or 18 after the point keep their exponent.
    """
    text = _col(x).cast("string")
    plain = F.regexp_replace(F.call_function(
        "format_number", text.try_cast("decimal(38,18)"), F.lit("0.0#################")), ",", "")
    exact = text.contains("E") & (plain.try_cast("double") == _col(x))
    return F.when(exact, plain).otherwise(text)


def concat_text(*parts) -> Column:
    """Concatenate strings and numbers as text; any null part makes the result null."""
    return F.concat(*[_col(p).cast("string") if not isinstance(p, str) else F.col(p) for p in parts])
