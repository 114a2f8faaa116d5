"""Reading the seller's four exports with their declared schemas.

The ledger (``operations``) and its three lookup tables (``barcode_match``,
``products``, ``cards``) are spreadsheet exports: every business column is
text, and ``row_id`` keeps the source order of the rows. A reader checks the
declared columns up front, so a missing column fails the read instead of a
later step, and reads only the columns a job selects (Parquet column pruning).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import iso_day_text
from ledgerlens.functions.text import blank_if_null

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()

OPERATIONS_SCHEMA = T.StructType([
    T.StructField("row_id", L, False),
    T.StructField("rrd_id", L, False),
    T.StructField("realizationreport_id", L, False),
    T.StructField("barcode", S),
    T.StructField("nm_id", S),
    T.StructField("sa_name", S),
    T.StructField("subject_name", S),
    T.StructField("supplier_oper_name", S),
    T.StructField("rr_dt", S),
    T.StructField("retail_amount", S),
    T.StructField("ppvz_for_pay", S),
    T.StructField("ppvz_spp_prc", S),
    T.StructField("loaded_at", TS, False),
])

BARCODE_MATCH_SCHEMA = T.StructType([
    T.StructField("row_id", L, False),
    T.StructField("barcode", S),
    T.StructField("qr", S),
    T.StructField("costPrice", S),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("row_id", L, False),
    T.StructField("qr", S),
    T.StructField("create_date", S),
    T.StructField("se", S),
    T.StructField("product_type", S),
    T.StructField("product", S),
    T.StructField("link_photo", S),
])

CARDS_SCHEMA = T.StructType([
    T.StructField("row_id", L, False),
    T.StructField("nmID", S),
    T.StructField("createdAt", S),
    T.StructField("updatedAt", S),
    T.StructField("description", S),
    T.StructField("photos", S),
])

SCHEMAS = {
    "operations": OPERATIONS_SCHEMA,
    "barcode_match": BARCODE_MATCH_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "cards": CARDS_SCHEMA,
}

#: Columns that an export may leave out; jobs that need them stop.
OPTIONAL = {"products": ("create_date", "se", "product_type", "product", "link_photo")}

#: Spreadsheet exports as CSV: a header row, and cells that may hold quotes, line breaks and outer spaces.
CSV_READING = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


class MissingColumnsError(ValueError):
    """A source lacks columns its declared schema requires."""


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Stop with the missing names if ``df`` lacks any of ``names``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks declared columns: {', '.join(missing)}")


def _conform(df: DataFrame, schema: T.StructType, source: str, optional: tuple[str, ...]) -> DataFrame:
    require_columns(df, [f.name for f in schema.fields if f.name not in optional], source)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read one export with its declared schema, text stored as it is (NULL kept).

    Parquet keeps its own ``row_id``. A CSV export (header row, every cell
    text) gets ``row_id`` from its position in the file unless it has one; the
    files of a folder follow each other by name. Columns in ``optional`` may be
    missing.
    """
    if fmt == "parquet":
        return _conform(spark.read.options(**(options or {})).parquet(path), schema, path, optional)
    if fmt == "csv":
        raw = spark.read.options(**CSV_READING | (options or {})).csv(path)
        if "row_id" not in raw.columns:
            raw = _with_source_order(raw)
        return _conform(raw, schema, path, optional)
    raise ValueError(f"unsupported format: {fmt}")


def _with_source_order(raw: DataFrame) -> DataFrame:
    # One task reads a whole file, so Spark's ids ascend within it (in their
    # lower 33 bits); tasks take files by size, so the file's place goes first.
    places = raw.sparkSession.createDataFrame(
        [(name, place) for place, name in enumerate(sorted(raw.inputFiles()))], "__file string, __place long"
    )
    at = raw.select("*", F.input_file_name().alias("__file"), F.monotonically_increasing_id().alias("__at"))
    return at.join(places, "__file").withColumn("row_id", F.expr("shiftleft(__place, 33) + __at % shiftleft(1L, 33)"))


def with_blank_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Every text column of the schema with NULL replaced by ``''``, others unchanged."""
    text = set(text_columns(schema))
    return df.select([
        (blank_if_null(c).alias(c) if c in text else F.col(c)) for c in df.columns
    ])


@dataclass
class LedgerTables:
    """The four exports of one seller, read lazily from a folder or given directly.

    ``folder`` holds ``operations``, ``barcode_match``, ``products`` and
    ``cards`` as ``<name>.parquet`` (or ``<name>.csv`` with ``fmt='csv'``).
    ``date_format`` names the layout of operation dates, such as ``dd.MM.yyyy``,
    if it isn't ``YYYY-MM-DD``.
    """

    spark: SparkSession
    folder: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)
    date_format: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, fmt: str = "parquet", date_format: str | None = None) -> "LedgerTables":
        return cls(spark=spark, folder=folder.rstrip("/"), fmt=fmt, date_format=date_format)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "LedgerTables":
        """Wrap DataFrames already in hand (for example a stream's micro-batch)."""
        return cls(spark=spark, frames=dict(frames))

    @property
    def label(self) -> str:
        """A folder name for what is published from these exports, different for each source folder."""
        if self.folder is None:
            return "unnamed"
        return f"{self.folder.rsplit('/', 1)[-1]}-{hashlib.sha1(self.folder.encode()).hexdigest()[:10]}"

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(f"no folder to read {name} from")
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            df = read_declared(self.spark, self.path(name), SCHEMAS[name], self.fmt, optional=OPTIONAL.get(name, ()))
            if name == "operations" and self.date_format:
                df = df.withColumn("rr_dt", iso_day_text("rr_dt", self.date_format))
            self.frames[name] = df
        return self.frames[name]

    def with_frame(self, name: str, df: DataFrame) -> "LedgerTables":
        return replace(self, frames=self.frames | {name: df})

    @property
    def operations(self) -> DataFrame:
        return self.table("operations")

    @property
    def barcode_match(self) -> DataFrame:
        return self.table("barcode_match")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")
