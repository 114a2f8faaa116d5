"""Product families: barcodes linked through a shared seller product or listing.

Two barcodes belong to one family when the barcode map gives both the same
``qr`` or ledger lines give both the same ``nm_id``, taken transitively. The
components are those of the bipartite graph of barcodes and their groups
(``qr`` and ``nm_id`` values), found in a number of rounds that grows with the
logarithm of the longest chain. Group-to-barcode edges are never expanded into
barcode pairs, so a product with many variants costs one edge per variant, not
one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.functions.text import blank_if_null
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.ledger import ReportWindow, report_window, window_facts
from ledgerlens.sources.tables import LedgerTables

INT_MAX = 2**31 - 1


def family_edges(tables: LedgerTables) -> DataFrame:
    """Distinct ``(barcode, group)`` edges; groups are tagged so ``qr`` and ``nm_id`` never collide."""
    m = tables.barcode_match.select(
        blank_if_null("barcode").alias("barcode"), blank_if_null("qr").alias("g")
    ).where((F.col("barcode") != "") & (F.col("g") != "")).select(
        "barcode", F.concat(F.lit("qr:"), F.col("g")).alias("grp")
    )
    o = tables.operations.select(
        blank_if_null("barcode").alias("barcode"), blank_if_null("nm_id").alias("g")
    ).where((F.col("barcode") != "") & (F.col("g") != "")).select(
        "barcode", F.concat(F.lit("nm:"), F.col("g")).alias("grp")
    )
    return m.unionByName(o).distinct()


def family_nodes(tables: LedgerTables) -> DataFrame:
    """Every non-blank barcode text of the barcode map or the ledger."""
    m = tables.barcode_match.select(blank_if_null("barcode").alias("barcode"))
    o = tables.operations.select(blank_if_null("barcode").alias("barcode"))
    return m.unionByName(o).where(F.col("barcode") != "").distinct()


def connected_families(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least barcode of its connected component (binary text order)."""
    # Barcodes are tagged as well, so that they sort before all groups.
    links = edges.select(F.concat(F.lit("b:"), "barcode").alias("barcode"), "grp")
    reached = connected_components(links, "barcode", "grp").where(F.col("node").startswith("b:")).select(
        F.substring("node", 3, INT_MAX).alias("barcode"), F.substring("component", 3, INT_MAX).alias("label")
    )
    return nodes.join(reached, "barcode", "left").select("barcode", F.coalesce("label", "barcode").alias("label"))


def product_family_components(tables: LedgerTables) -> DataFrame:
    """Per barcode: its family (least barcode of the component) and the family's size."""
    labels = connected_families(family_nodes(tables), family_edges(tables))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "label").select(
        "barcode", F.col("label").alias("family"), "family_size"
    )


def family_commission_summary(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Window commission and mean rates per product family (each window line once)."""
    w = window if window is not None else report_window(tables.operations, days)
    f = window_facts(tables.operations, w, types).where(F.col("barcode") != "")
    sr = types.is_sale_or_return("supplier_oper_name")
    p = f.groupBy("barcode").agg(
        F.sum("contribution").alias("c"),
        F.sum(F.when(sr, F.col("rk"))).alias("rk_sum"), F.count(F.when(sr, F.col("rk"))).alias("rk_n"),
        F.sum(F.when(sr, F.col("spp_prc"))).alias("spp_sum"),
        F.count(F.when(sr, F.col("spp_prc"))).alias("spp_n"),
    )
    fam = product_family_components(tables).select("barcode", "family")
    g = p.join(fam, "barcode").groupBy("family").agg(
        F.count(F.lit(1)).alias("n_barcodes"),
        F.sum("c").alias("c"),
        F.sum("rk_sum").alias("rk_sum"), F.sum("rk_n").alias("rk_n"),
        F.sum("spp_sum").alias("spp_sum"), F.sum("spp_n").alias("spp_n"),
    )
    return g.select(
        "family", "n_barcodes",
        F.coalesce("c", F.lit(0.0)).alias("commission_sum"),
        F.coalesce(F.col("rk_sum") / F.when(F.col("rk_n") > 0, F.col("rk_n")), F.lit(0.0)).alias("avg_rk"),
        F.coalesce(F.col("spp_sum") / F.when(F.col("spp_n") > 0, F.col("spp_n")), F.lit(0.0)).alias("avg_spp"),
    )
