"""Reading the corpus tables, and cutting long plans at a shared checkpoint."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One or more characters between words: space and the control characters 9 to 13.
GAPS = r"[\x20\x09-\x0D]+"

#: Bits of a bit map, as a power of two: 8 MB on every executor.
MAP_BITS = 26


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder and go on from the stored rows.

    The folder is the session's ``spark.checkpoint.dir``, which all executors
    share, so the rows outlive any executor. Only a session without that
    setting, which then runs on one machine, gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            df.sparkSession.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoint-")
        )
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text, in order (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def bit_map(places: DataFrame) -> np.ndarray:
    """Bit map of fixed size with the bits set that the column ``place`` names."""
    return bit_maps(places, F.lit(True))[0]


def bit_maps(places: DataFrame, *marks: Column) -> list[np.ndarray]:
    """A bit map for each of ``marks``, of the places of rows for which it holds.

    Spark builds the maps in pieces of 4,096 bytes, so few rows reach the driver.
    """
    # Spark counts places from 1.
    piece, bit = (F.call_function(f, F.col("place") + 1) for f in ("bitmap_bucket_number", "bitmap_bit_position"))
    maps = [np.zeros(1 << (MAP_BITS - 6), dtype=np.int64) for _ in marks]
    parts = [F.bitmap_construct_agg(F.when(mark, bit)).alias(f"bits{i}") for i, mark in enumerate(marks)]
    for row in places.where("place IS NOT NULL").groupBy(piece.alias("piece")).agg(*parts).toLocalIterator():
        for i, bits in enumerate(maps):
            words = np.frombuffer(row[f"bits{i}"], dtype=np.int64)
            start = (row["piece"] - 1) * len(words)
            bits[start : start + len(words)] = words
    return maps


def in_map(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 6] >> (places & 63)) & 1 == 1
