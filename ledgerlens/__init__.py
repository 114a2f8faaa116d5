"""Commission analytics for a marketplace seller's ledger, on Apache Spark.

From the seller's ledger of sales, returns and logistics charges and three
lookup tables (barcode map, product catalogue, listing cards), the jobs
compute what commission the marketplace really kept: per product and per
barcode over a trailing window, as summaries and as day-by-day matrices, plus
audits, trends, approximate statistics, models and streaming variants.
"""

__version__ = "0.1.0"
