"""Jobs over the input tables: each function takes ``(spark, folder)`` and returns a DataFrame.

A job reads the tables it needs from ``folder`` with their declared schemas,
composes operators, and, where its purpose is to write somewhere, writes under
the session's checkpoint folder and returns what it wrote, read back.
"""
