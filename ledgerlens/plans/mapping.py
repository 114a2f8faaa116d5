"""Proposals for barcodes that the barcode map lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lookups import match_rows
from ledgerlens.sources.tables import LedgerTables


def suggest_barcode_mappings(tables: LedgerTables) -> DataFrame:
    """A ``qr`` for each barcode of the ledger that the barcode map lacks, if mapped barcodes of its listings agree on one.

    Each mapped barcode that shares a listing with it supports the products that
    it is mapped to. The ``qr`` with the most support is proposed, none if
    several have as much; ``n_candidates`` tells how many have any.

    Barcodes that stand in the same listings have the same neighbours. So
    listings are joined by such groups of barcodes, never barcode by barcode: a
    listing with very many barcodes is one group on either side, or a few.
    """
    lines = tables.operations.select("barcode", "nm_id").where("barcode <> ''").distinct()
    match = match_rows(tables.barcode_match).select("barcode", "qr").distinct()
    mapped = match.select("barcode").distinct()
    placed = lines.where("nm_id <> ''")
    # Two hashes of 64 bits stand for a set of listings, however many there are.
    hashes = [F.bit_xor(F.xxhash64("nm_id", F.lit(seed))) for seed in (0, 1)]
    groups = placed.groupBy("barcode").agg(F.struct(F.count("nm_id").alias("n"), *[h.alias(f"h{i}") for i, h in enumerate(hashes)]).alias("listings"))
    group_listings = placed.join(groups, "barcode")

    asking = group_listings.join(mapped, "barcode", "left_anti").select(F.col("listings").alias("asking"), "nm_id").distinct()
    helping = group_listings.join(mapped, "barcode", "left_semi").select("listings", "nm_id").distinct()
    votes = groups.join(match.where("qr <> ''"), "barcode").groupBy("listings", "qr").agg(F.count("barcode").alias("votes"))
    neighbours = asking.join(helping, "nm_id").select("asking", "listings").distinct()
    support = neighbours.join(votes, "listings").groupBy("asking", "qr").agg(F.sum("votes").alias("support"))
    by_support = support.groupBy("asking", "support").agg(F.count("qr").alias("n"), F.min("qr").alias("qr"))
    best = by_support.groupBy("asking").agg(F.max(F.struct("support", "n", "qr")).alias("best"), F.sum("n").alias("n_candidates"))

    unmapped = lines.select("barcode").distinct().join(mapped, "barcode", "left_anti").join(groups, "barcode", "left")
    return unmapped.join(best.withColumnRenamed("asking", "listings"), "listings", "left").select(
        "barcode", F.when(F.col("best.n") == 1, F.col("best.qr")).alias("suggested_qr"),
        F.coalesce("best.support", F.lit(0)).alias("support"), F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
    )
