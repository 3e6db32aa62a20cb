"""What several of the operators share: stored intermediate tables, carried rows, words of Arrow text."""

from __future__ import annotations

import ctypes

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import job_folder, ship_package, use_utc

#: Java pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ready(spark: SparkSession) -> None:
    """Give Python workers this package, and long texts in batches that they can hold beside their own arrays.

    Executors read few texts at a time as well: with thousands of long ones in a batch their heap grows by far more than is in use.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    use_utc(spark)
    ready(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    It cuts the lineage: later steps read finished files, also after executors are lost.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame, but: str | None = None) -> Column:
    """All columns of a row, ``but`` for one, as one struct, so that working columns can't clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns if c != but]).alias("row")


def with_results(df: DataFrame, *results: str, order: list[str] | None = None) -> DataFrame:
    """The carried ``row`` unpacked, in the given column ``order``, then ``results``; these replace columns of their names."""
    left = {r.lower(): r for r in results}
    columns = [F.col(left.pop(name.lower())) if name.lower() in left else F.col("row")[name].alias(name)
               for name in order or df.schema["row"].dataType.names]
    return df.select(*columns, *left.values())


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A reproducible number strictly between 0 and 1 for each row."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12)
    return (bits + F.lit(0.5)) / F.lit(float(2**52))


def training_rows(remainder: int, modulus: int) -> Column:
    """True for rows held out of training: crc32 of the decimal ``doc_id`` leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def give_back() -> None:
    """Return freed memory to the system: a worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches, limit: int = 8 << 20):
    """Record batches cut so that the ``text`` of each holds about ``limit`` bytes, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // limit
        edges = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else []
        for start, end in zip(edges, [*edges[1:], len(group)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
    give_back()


def words(text: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text: where each text's words start and end, each word's code, and the distinct words."""
    parts = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    flat = parts.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    bounds = np.concatenate([[0], np.concatenate([[0], np.cumsum(full)])[ends]]).astype(np.int64)
    flat = flat.filter(pa.array(full))
    coded = (pc.ascii_lower(flat) if lower else flat).dictionary_encode()
    return bounds, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hashed(strings: pa.Array, key: str = "0123456789abcdef") -> np.ndarray:
    """A 64-bit hash of each string."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), hash_key=key, categorize=False)


def labelled_sample(labels: DataFrame, label: str, each: int, seed: int = 0) -> DataFrame:
    """About ``each`` rows of every value of ``label``, or all of a rarer one, chosen by a hash of ``doc_id``."""
    counts = labels.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, min(1.0, each / n)).otherwise(share)
    return labels.where(F.col(label).isNotNull() & (unit_hash(F.col("doc_id"), seed=seed) < share))


def byte_ends(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts after one another, and where each text ends."""
    text = pc.fill_null(text, "")
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    bounds = np.frombuffer(text.buffers()[1], kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = text.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds[1:] - bounds[0]
