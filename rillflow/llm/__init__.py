"""Preparing text and vectors for training language models: filters, deduplication, search, mixing, packing.

Every module has an operator that takes and returns DataFrames, and a thin job
``(spark, folder) -> DataFrame`` that applies it to a whole table of the folder.
"""
