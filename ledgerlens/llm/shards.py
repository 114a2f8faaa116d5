"""Shard assignment by jump consistent hashing.

A row's key and the number of shards alone decide its shard; there is no table
of the ring. With one more shard, a row either stays or moves to the new shard,
so growing from n to n + 1 moves one row in n + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 40
#: Bytes that a stored row takes beside its text.
ROW_BYTES = 16
#: Rows that are numbered together, about.
RUN_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to shards - 1."""
    keys = keys.astype(np.int64).view(np.uint64)
    shard, following = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * (float(1 << 31) / chance)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key, a column of any type; equal keys, missing ones too, share a shard."""

    @F.pandas_udf("int")
    def jumped(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards), dtype="int32")

    return jumped(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """``rows`` with the place of each in its shard, from 0 without gaps.

    A shard grows with the table, so it is numbered in runs of about RUN_ROWS
    rows. Runs are told apart by a hash of ``order``; each starts where the runs
    before it end. Rows that agree in all columns of ``order`` take places next
    to each other in any order.
    """
    runs = max(1, rows.count() // (SHARDS * RUN_ROWS))
    dealt = rows.withColumn("__run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    sizes = dealt.groupBy(shard, "__run").agg(F.count("*").alias("__size"))
    before = Window.partitionBy(shard).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__run", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(shard, "__run").orderBy(*order)) - 1
    return dealt.withColumn(slot, within).join(starts, [shard, "__run"]).withColumn(slot, F.col(slot) + F.col("__start")).drop("__run", "__start")


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Every document's place among the shards of a data set, by its id.

    One row for each document: doc_id, size (UTF-8 bytes and ROW_BYTES),
    text_crc32 (0 for a missing text), law ('key': id and shard count decide),
    shard, slot (its place there) and grown_shard, its shard if there were one more.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    placed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(placed, "shard", ["doc_id", "size", "text_crc32"]).select(columns)
