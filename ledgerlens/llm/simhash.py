"""Near-duplicate documents by SimHash, with every close pair of fingerprints found exactly.

A fingerprint has 64 bits, one of them set if more than half of a text's hashed
word shingles set it. Two fingerprints that differ in few bits also have nearly
the same number of set bits, in every part of them. So fingerprints are dealt
into tiles by these numbers; two tiles whose numbers differ by more than the
radius hold no close pair and are never compared. The others are compared in
full, by exclusive-or and bit counts over whole tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.session import checkpoint_root

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Fingerprints in a tile, about: two tiles are one row of the comparison.
TILE = 512
#: Bits that the number of set bits of one part takes in a tile's key.
PART_BITS = 7


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Repeated shingles count each time; a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    windows = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in windows], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text."""

    @F.pandas_udf("long")
    def hashed(batch: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return hashed(text)


def _parts(n: int) -> int:
    """Parts by whose bit counts n fingerprints are dealt, so that a tile key has some hundred of them."""
    usual_keys = {1: 16, 2: 140, 4: 4_700, 8: 1_400_000}
    return max([parts for parts, keys in usual_keys.items() if keys * 128 <= n], default=1)


def _nearby(parts: int, radius: int) -> list[int]:
    """Differences of tile keys that close fingerprints can have, one of each two opposite ones, and 0."""
    steps = range(-radius, radius + 1)
    if parts == 1:
        return [d for d in steps if d >= 0]
    deltas = {(0,) * parts}
    for _ in range(radius):
        deltas |= {d[:i] + (d[i] + s,) + d[i + 1 :] for d, i, s in product(deltas, range(parts), (-1, 1))}
    return sorted(k for d in deltas if (k := sum(x << PART_BITS * i for i, x in enumerate(d))) >= 0)


def _close_pairs(here: np.ndarray, there: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs between two tiles connect, at most one for each fingerprint."""
    # Of a negative number, bit counts would be those of its amount.
    close = np.bitwise_count((here[:, None] ^ there[None, :]).view(np.uint64)) <= radius
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    if not len(rows):
        return rows, rows
    close = close[np.ix_(rows, columns)]
    nodes = np.concatenate([here[rows], there[columns]])
    # Everything takes the lowest number that it is linked to, until nothing changes.
    left, right = np.arange(len(rows)), np.full(len(columns), len(nodes))
    while True:
        nearest = np.where(close, left[:, None], len(nodes)).min(0)
        again = np.where(close, nearest[None, :], len(nodes)).min(1)
        if (again == left).all() and (nearest == right).all():
            break
        left, right = again, nearest
    reached = nodes[np.concatenate([left, right])]
    linked = reached != nodes
    return nodes[linked], reached[linked]


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that connect all pairs within ``radius`` bits."""
    n = prints.count()
    parts = _parts(n)
    width = 64 // parts
    key = sum(
        (
            F.bit_count(F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit(-1 if parts == 1 else (1 << width) - 1))).cast("long")
            * F.lit(1 << PART_BITS * i)
            for i in range(parts)
        ),
        F.lit(0).cast("long"),
    )
    keyed = prints.select("print", key.alias("key"))
    # A key with many fingerprints has several tiles.
    tiles_of = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = keyed.join(tiles_of, "key").withColumn("tile", F.pmod(F.xxhash64("print"), "tiles"))
    tiles = dealt.groupBy("key", "tile").agg(F.collect_list("print").alias("prints"))
    # A tile visits each tile of the nearby keys by name, so that the pairs of a common key are spread over tasks.
    keys = tiles_of.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"))
    visits = keys.select(
        F.explode(F.lit(_nearby(parts, radius)).cast("array<long>")).alias("step"),
        (F.col("key") - F.col("step")).alias("from_key"), "key", "tile",
    )
    visits = visits.join(tiles_of.select(F.col("key").alias("from_key"), F.col("tiles").alias("from_tiles")), "from_key")
    visits = visits.withColumn("from_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("from_tiles") - 1)))
    visitors = tiles.select(F.col("key").alias("from_key"), F.col("tile").alias("from_tile"), F.col("prints").alias("visiting"))
    meetings = visits.where("step != 0 or from_tile <= tile").join(visitors, ["from_key", "from_tile"]).join(tiles, ["key", "tile"])
    meetings = meetings.select("prints", "visiting")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for here, there in zip(batch["prints"], batch["visiting"]):
                a, b = _close_pairs(here, there, radius)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    return meetings.mapInPandas(compared, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Groups of documents that chains of close fingerprints connect.

    One row for each row of ``documents``: its key, its fingerprint (a number)
    and component_id, the smallest key of its group. Texts without words share
    the fingerprint 0, which links like any other. Rows without a key are in a
    group but never name it.
    """
    checkpoint_root(documents.sparkSession)
    hashed = documents.select(F.col(key), fingerprints(F.col(text), shingle).alias("print")).checkpoint()
    same = hashed.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    reached = connected_components(close_links(same.select("print"), radius), "a", "b").withColumnRenamed("node", "print")
    named = same.join(reached, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(firsts, "component").select("print", "component_id")
    return hashed.join(groups, "print").select(key, F.col("print").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits) and component_id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
