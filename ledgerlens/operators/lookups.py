"""Keys and multiplicities of the lookup tables, and first-row selection.

Lookup keys are never checked for uniqueness in the source exports, so every
join here keeps the fan-out a repeated key causes. ``first_per_key`` picks the
first row of each key in source order with a ``min`` over a struct that
starts with the order columns: it is a plain aggregate, so it combines map-side
and a hot key never gathers its rows into one task (a ``row_number`` window
would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_if_null


def first_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """The row with the least ``order`` per ``keys``; its ``order`` and ``columns``.

    ``count_as`` adds the number of rows of each key under that name.
    """
    fields = [F.col(c).alias(c) for c in [*order, *columns]]
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *columns]],
                      *([count_as] if count_as else []))


def match_rows(barcode_match: DataFrame) -> DataFrame:
    """Barcode map rows with blank-filled keys: ``barcode``, ``qr``, ``match_row_id``, ``costPrice``."""
    return barcode_match.select(
        blank_if_null("barcode").alias("barcode"),
        blank_if_null("qr").alias("qr"),
        F.col("row_id").alias("match_row_id"),
        F.col("costPrice"),
    )


def product_counts(products: DataFrame) -> DataFrame:
    """Number of catalogue rows per product id text (``qr``, ``n_products``)."""
    return products.groupBy(blank_if_null("qr").alias("qr")).agg(
        F.count(F.lit(1)).alias("n_products")
    )


def card_counts(cards: DataFrame) -> DataFrame:
    """Number of card rows per listing id text (``nm_id``, ``n_cards``)."""
    return cards.groupBy(blank_if_null("nmID").alias("nm_id")).agg(
        F.count(F.lit(1)).alias("n_cards")
    )


def star_weights(barcode_match: DataFrame, products: DataFrame) -> DataFrame:
    """Rows one ledger line of a barcode becomes after the map and catalogue joins.

    Each map row of the barcode yields one row per catalogue row of its ``qr``,
    or one row when the catalogue lacks it. Barcodes absent from the map are
    absent here (weight 1).
    """
    m = match_rows(barcode_match).select("barcode", "qr")
    per_match = m.join(product_counts(products), "qr", "left").select(
        "barcode", F.greatest(F.coalesce("n_products", F.lit(0)), F.lit(1)).alias("w")
    )
    return per_match.groupBy("barcode").agg(F.sum("w").alias("star_weight"))
