"""The two commission reports and their building blocks.

Both reports show, per key, what commission the marketplace really kept over
the trailing window: net commission in money, mean real commission rate, mean
customer discount and their total, then a day-by-day matrix of the rate, the
discount and the total. The product report is keyed by the seller's product id
(``qr``, through the barcode map); the barcode report by barcode, through the
barcode map, the product catalogue and the listing cards, each join keeping
unmatched rows and multiplying repeated keys.

Plan shape: the window facts are reduced once to partial sums per barcode and
day (``metric_partials``), joined to the lookup tables as partials, and rolled
up. The summary and the wide day matrix come out of one aggregation per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.photos import IMAGE_FORMULA, first_photo_url
from ledgerlens.functions.text import blank_if_null
from ledgerlens.operators.ledger import ReportWindow, report_window, window_facts
from ledgerlens.operators.lookups import (
    card_counts,
    first_per_key,
    match_rows,
    product_counts,
    star_weights,
)
from ledgerlens.operators.metrics import (
    PARTIALS,
    daily_measures,
    metric_partials,
    rollup,
    summary_columns,
    summary_metrics,
)
from ledgerlens.sources.tables import LedgerTables, require_columns

SUMMARY_COLUMNS = ["commission_sum", "avg_rk", "avg_spp", "avg_total"]
PRODUCT_ATTRIBUTES = ["create_date", "se", "product_type", "product", "link_photo"]
MEASURES = ["RK", "SPP", "TOTAL"]


class ReportKeyError(ValueError):
    """A report key cannot be looked up exactly once in a catalogue."""


def _window(tables: LedgerTables, window: ReportWindow | None, days: int) -> ReportWindow:
    return window if window is not None else report_window(tables.operations, days)


# ---------------------------------------------------------------- partials


def barcode_day_partials(
    tables: LedgerTables, window: ReportWindow, types: OperationTypes = DEFAULT_TYPES,
    keys: tuple[str, ...] = ("barcode", "op_day"),
) -> DataFrame:
    """Window facts reduced to metric partials per ``keys`` (no lookup joins)."""
    return metric_partials(window_facts(tables.operations, window, types), list(keys), types)


def product_day_partials(
    tables: LedgerTables, window: ReportWindow, types: OperationTypes = DEFAULT_TYPES
) -> DataFrame:
    """Partials per ``qr`` and day: barcode partials joined to every map row of the barcode.

    Barcodes without a map row have no ``qr`` and drop out; a barcode mapped
    twice counts twice.
    """
    p = barcode_day_partials(tables, window, types)
    m = match_rows(tables.barcode_match).select("barcode", "qr")
    return rollup(p.join(m, "barcode"), ["qr", "op_day"])


def barcode_star_inputs(
    tables: LedgerTables, window: ReportWindow, types: OperationTypes = DEFAULT_TYPES
) -> tuple[DataFrame, str, Column]:
    """Partials per barcode, listing and day with the row weight of the star join.

    The joins to map, catalogue and cards only multiply rows, so each line
    counts ``star_weight × n_cards`` times (1 for a missing side) without
    materialising the joined rows. Returns the partials, their key and the weight.
    """
    p = barcode_day_partials(tables, window, types, keys=("barcode", "nm_id", "op_day"))
    weighted = (
        p.join(star_weights(tables.barcode_match, tables.products), "barcode", "left")
        .join(card_counts(tables.cards), "nm_id", "left")
    )
    w = F.coalesce("star_weight", F.lit(1)) * F.coalesce("n_cards", F.lit(1))
    return weighted, "barcode", w


def barcode_star_partials(
    tables: LedgerTables, window: ReportWindow, types: OperationTypes = DEFAULT_TYPES
) -> DataFrame:
    """Partials per barcode and day over the ledger joined to map, catalogue and cards."""
    weighted, key, w = barcode_star_inputs(tables, window, types)
    return rollup(weighted, [key, "op_day"], weight=w)


# ---------------------------------------------------------------- summaries


def product_commission_summary(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Net commission, mean rate, mean discount and their total per ``qr`` over the window."""
    w = _window(tables, window, days)
    return summary_metrics(rollup(product_day_partials(tables, w, types), ["qr"]), ["qr"])


def barcode_commission_summary(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """The same four metrics per barcode, unmapped barcodes and ``''`` included."""
    w = _window(tables, window, days)
    return summary_metrics(rollup(barcode_star_partials(tables, w, types), ["barcode"]), ["barcode"])


# ---------------------------------------------------------------- daily series


def _daily(partials: DataFrame, key: str) -> DataFrame:
    m = daily_measures(partials.where(F.col("n_sale_return") > 0), [key, "op_day"])
    return m.withColumnRenamed("op_day", "day")


def product_daily_means(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Sparse daily means per ``qr``: only days with sales or returns, no filling."""
    w = _window(tables, window, days)
    return _daily(product_day_partials(tables, w, types), "qr")


def dense_daily(daily: DataFrame, keys: DataFrame, key: str, window: ReportWindow) -> DataFrame:
    """Every key × every window day, sparse measures joined on, gaps as 0.

    The grid is generated per key row with ``sequence``, not by a join.
    """
    grid = keys.select(key, F.explode(F.sequence(F.lit(window.start), F.lit(window.end))).alias("day"))
    return grid.join(daily, [key, "day"], "left").na.fill(0.0, MEASURES).select(key, "day", *MEASURES)


def product_daily_rates(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Gap-filled daily ``RK``, ``SPP``, ``TOTAL`` per ``qr`` for all window days."""
    w = _window(tables, window, days)
    qd = product_day_partials(tables, w, types)
    keys = qd.select("qr").distinct()
    return dense_daily(_daily(qd, "qr"), keys, "qr", w)


def barcode_daily_rates(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Gap-filled daily ``RK``, ``SPP``, ``TOTAL`` per barcode, star-join weighted."""
    w = _window(tables, window, days)
    bd = barcode_star_partials(tables, w, types)
    keys = bd.select("barcode").distinct()
    return dense_daily(_daily(bd, "barcode"), keys, "barcode", w)


def day_labels(window: ReportWindow) -> list[str]:
    """The 90 day-column names, oldest day first: ``YYYY-MM-DD_RK``, ``_SPP``, ``_TOTAL``."""
    return [f"{d}_{m}" for d in window.labels for m in MEASURES]


def summary_with_day_matrix(
    partials: DataFrame, key: str, window: ReportWindow, weight: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Summary metrics and the wide day matrix per key, from partials keyed by ``key`` and day.

    Partials are first rolled up per key and day (``weight`` repeats each
    partial, for repeated lookup keys); one aggregation per key then sums the
    summary and gathers the key's day measures, at most one entry per window
    day, from which the 90 day columns are read. Days without values are 0.
    ``keep`` names partial sums that follow as they are.
    """
    daily = rollup(partials, [key, "op_day"], weight=weight)
    rk = F.when(F.col("rk_n") > 0, F.col("rk_sum") / F.col("rk_n"))
    spp = F.when(F.col("spp_n") > 0, F.col("spp_sum") / F.col("spp_n"))
    entry = F.struct(
        F.date_diff(F.col("op_day"), F.lit(window.start)).alias("i"),
        rk.alias("RK"), spp.alias("SPP"), (rk + spp).alias("TOTAL"),
    )
    per_key = daily.groupBy(key).agg(
        *[F.sum(c).alias(c) for c in PARTIALS],
        F.map_from_entries(F.collect_list(F.struct(entry["i"], entry))).alias("days"),
    )
    # The 90 cells as SQL text in one projection: building them as Column
    # objects costs several calls into the JVM per cell.
    cells = [
        f"coalesce(element_at(days, {i}).{m}, 0.0D) AS `{label}_{m}`"
        for i, label in enumerate(window.labels) for m in MEASURES
    ]
    summary = per_key.select(key, *summary_columns(), *keep, "days")
    return summary.selectExpr(f"`{key}`", *[f"`{c}`" for c in SUMMARY_COLUMNS], *cells, *keep)


# ---------------------------------------------------------------- attributes


def product_attribute_block(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, keys: DataFrame | None = None,
) -> DataFrame:
    """Catalogue attributes per report ``qr``, looked up strictly.

    ``keys`` (default: the product summary's keys) may carry more columns,
    which follow the attributes. An attribute that the catalogue lacks is left out.

    A report ``qr`` with no catalogue row, or with several, stops the job with
    an error naming it. The check sits in the ``qr`` column itself so that no
    projection can prune it away.
    """
    if keys is None:
        keys = product_commission_summary(tables, window, days, types).select("qr")
    present = [c for c in PRODUCT_ATTRIBUTES if c in tables.products.columns]
    cat = first_per_key(
        tables.products.select(
            blank_if_null("qr").alias("qr"), "row_id", *[blank_if_null(c).alias(c) for c in present],
        ),
        ["qr"], ["row_id"], present, count_as="n_products",
    )
    n = F.coalesce(F.col("n_products"), F.lit(0))
    checked_qr = F.when(n == 1, F.col("qr")).otherwise(
        F.raise_error(F.concat(
            F.lit("product report: qr '"), F.col("qr"), F.lit("' has "),
            n.cast("string"), F.lit(" catalogue rows, expected exactly 1"),
        )).cast("string")
    )
    extra = [c for c in keys.columns if c != "qr"]
    return keys.join(cat, "qr", "left").select(
        checked_qr.alias("qr"), *present, F.lit(IMAGE_FORMULA).alias("product_image"),
        *extra,
    )


def products_missing_for_report(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Report ``qr`` values whose catalogue row count is not exactly 1."""
    keys = product_commission_summary(tables, window, days, types).select("qr")
    return (
        keys.join(product_counts(tables.products), "qr", "left")
        .select("qr", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))
        .where(F.col("n_products") != 1)
    )


FIRST_ROW_COLUMNS = ["sa_name", "nm_id", "subject_name", "supplier_oper_name"]


def barcode_first_ledger_row(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per barcode, its first window row in source order (logistics included)."""
    w = _window(tables, window, days)
    facts = window_facts(tables.operations, w, types)
    first = first_per_key(facts, ["barcode"], ["row_id"], FIRST_ROW_COLUMNS, count_as="n_rows")
    return first.select(
        "barcode", F.col("row_id").alias("first_row_id"), *FIRST_ROW_COLUMNS, "n_rows"
    )


CARD_ATTRIBUTES = ["createdAt", "updatedAt", "photos"]
BARCODE_ATTRIBUTES = [
    "qr", "create_date", "se", "product_type", "product", "link_photo", "product_image",
    "account", "card_created_at", "card_updated_at", "barcode", "card_id", "category",
    "seller_article", "card_photo_url", "card_image",
]


def barcode_attribute_block(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, null_safe: bool = True,
) -> DataFrame:
    """The 16 attribute columns of the barcode report, one row per report barcode.

    "First" is source order: the barcode's first window row decides its
    article and listing; its first map row decides its ``qr``; the first
    catalogue row of that ``qr`` and the first card of that listing give the
    attributes. The category is the ``subject_name`` of the first window row
    (over all barcodes) that joined the same card. With ``null_safe`` (the
    default) all rows without a card form one group, so every card-less
    barcode takes the category of the first card-less row; otherwise it is
    ``''``.
    """
    require_columns(tables.products, PRODUCT_ATTRIBUTES, "products")
    w = _window(tables, window, days)
    facts = window_facts(tables.operations, w, types)
    # One pass over the window facts: the first line of each (barcode, listing).
    per_listing = first_per_key(facts, ["barcode", "nm_id"], ["row_id"], ["sa_name", "subject_name"])
    cards = tables.cards.select(
        blank_if_null("nmID").alias("nm_id"), "row_id",
        *[F.col(c) for c in CARD_ATTRIBUTES],
        F.col("nmID").alias("card_nmID"),
    )
    first_card = first_per_key(cards, ["nm_id"], ["row_id"], [*CARD_ATTRIBUTES, "card_nmID"]) \
        .withColumnRenamed("row_id", "card_row_id")
    listed = first_card.select("nm_id", F.lit(True).alias("has_card"))

    # The card each line joined: its listing id if a card exists, else none.
    keyed = per_listing.join(listed, "nm_id", "left").withColumn(
        "card_key", F.when(F.col("has_card"), F.col("nm_id"))
    )
    first_rows = first_per_key(keyed, ["barcode"], ["row_id"], ["sa_name", "card_key"])
    category = first_per_key(keyed, ["card_key"], ["row_id"], ["subject_name"]) \
        .select(F.col("card_key").alias("category_key"), F.col("subject_name").alias("category"))

    first_match = first_per_key(
        match_rows(tables.barcode_match), ["barcode"], ["match_row_id"], ["qr"]
    ).select("barcode", "qr")
    first_product = first_per_key(
        tables.products.select(
            blank_if_null("qr").alias("qr"), "row_id",
            *[F.col(c) for c in PRODUCT_ATTRIBUTES],
        ),
        ["qr"], ["row_id"], PRODUCT_ATTRIBUTES,
    ).drop("row_id")

    cat_join = (
        F.col("card_key").eqNullSafe(F.col("category_key")) if null_safe
        else F.col("card_key") == F.col("category_key")
    )
    out = (
        first_rows
        .join(first_match, "barcode", "left")
        .join(first_product, "qr", "left")
        .join(first_card.withColumnRenamed("nm_id", "card_key"), "card_key", "left")
        .join(category, cat_join, "left")
    )
    text = blank_if_null
    return out.select(
        text("qr").alias("qr"),
        *[text(c).alias(c) for c in PRODUCT_ATTRIBUTES],
        F.lit(IMAGE_FORMULA).alias("product_image"),
        F.lit("").alias("account"),
        text("createdAt").alias("card_created_at"),
        text("updatedAt").alias("card_updated_at"),
        F.col("barcode"),
        text("card_nmID").alias("card_id"),
        text("category").alias("category"),
        text("sa_name").alias("seller_article"),
        first_photo_url("photos").alias("card_photo_url"),
        F.lit(IMAGE_FORMULA).alias("card_image"),
    )


def cards_first_per_listing(tables: LedgerTables) -> DataFrame:
    """One card per listing id text (NULL as ``''``): its first row in source order."""
    cols = ["createdAt", "updatedAt", "description", "photos"]
    cards = tables.cards.select(
        blank_if_null("nmID").alias("nmID"), "row_id", *[blank_if_null(c).alias(c) for c in cols]
    )
    return first_per_key(cards, ["nmID"], ["row_id"], cols, count_as="n_rows")


# ---------------------------------------------------------------- full reports


def product_figures(tables: LedgerTables, window: ReportWindow, types: OperationTypes = DEFAULT_TYPES) -> DataFrame:
    """The product report's figures per ``qr``, with n_rows, the lines behind them; NULL stands for unmapped barcodes."""
    p = barcode_day_partials(tables, window, types)
    m = match_rows(tables.barcode_match).select("barcode", "qr")
    return summary_with_day_matrix(p.join(m, "barcode", "left"), "qr", window, keep=("n_rows",))


def product_report_of(tables: LedgerTables, figures: DataFrame, window: ReportWindow) -> DataFrame:
    """The product report from its figures: catalogue attributes joined, columns and rows in order."""
    attrs = product_attribute_block(tables, window, keys=figures.where("qr IS NOT NULL"))
    present = [c for c in PRODUCT_ATTRIBUTES if c in attrs.columns]
    return attrs.select("qr", *present, "product_image", *SUMMARY_COLUMNS, *day_labels(window)).orderBy("qr")


def product_commission_report(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """One row per ``qr``: 7 attributes, 4 summary metrics, 30 days × 3 measures (101 columns).

    Rows ascend by ``qr`` as binary text.
    """
    w = _window(tables, window, days)
    p = barcode_day_partials(tables, w, types)
    m = match_rows(tables.barcode_match).select("barcode", "qr")
    return product_report_of(tables, summary_with_day_matrix(p.join(m, "barcode"), "qr", w), w)


def barcode_commission_report(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES, null_safe: bool = True,
) -> DataFrame:
    """One row per barcode: 16 attributes, 4 summary metrics, 30 × 3 daily (110 columns).

    Missing text is ``''``; rows ascend by barcode as binary text.
    """
    w = _window(tables, window, days)
    weighted, key, weight = barcode_star_inputs(tables, w, types)
    wide = summary_with_day_matrix(weighted, key, w, weight=weight)
    attrs = barcode_attribute_block(tables, w, types=types, null_safe=null_safe)
    return (
        attrs.join(wide, "barcode")
        .select(*BARCODE_ATTRIBUTES, *SUMMARY_COLUMNS, *day_labels(w))
        .orderBy("barcode")
    )
