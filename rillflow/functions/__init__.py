"""Column functions with the exact semantics of JVM string, time and integer routines.

All of them return Spark ``Column`` expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from rillflow.functions.numeric import java_rem, parity_partition, trunc_div
from rillflow.functions.text import (
    concat_text, decimal_text, java_hash32, java_split, java_trim, strict_double,
    strict_long, utf16_length, wrap_int32,
)
from rillflow.functions.time import (
    format_utc_millis, millis_to_time, row_time, seconds_to_time, window_bounds,
)

__all__ = [
    "concat_text", "decimal_text", "format_utc_millis", "java_hash32", "java_rem", "java_split",
    "java_trim", "millis_to_time", "parity_partition", "row_time", "seconds_to_time",
    "strict_double", "strict_long", "trunc_div", "utf16_length", "window_bounds", "wrap_int32",
]
