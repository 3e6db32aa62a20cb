"""rillflow: composable PySpark operators for call logs, sensor readings, topics and text.

Every operator is a ``DataFrame -> DataFrame`` function (or a small job that
reads and writes folders) expressed with Spark's DataFrame/SQL API, so that
Catalyst plans it and Tungsten runs it.  Batch and Structured Streaming share
the same column logic.
"""

__version__ = "0.1.0"
