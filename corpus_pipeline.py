"""From raw documents to a clean, deduplicated and encoded training corpus.

Each stage takes the documents that the one before it kept and returns those it
keeps, with all their columns; the last one adds their encoding. Stages are
written as Parquet in the shared checkpoint folder and read again, so a lost
executor repeats a part of one stage at most.

Rows are judged one by one: documents without an id, or that share one, are
treated like any other. A missing text counts as an empty one, which the quality
rules reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import without_leaks
from ledgerlens.llm.language import fit_languages
from ledgerlens.llm.pieces import PieceCodec, with_pieces
from ledgerlens.llm.quality import fit_quality
from ledgerlens.llm.resources import read_resource
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.judge(F.col("text"))["kept"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus is known to hold; texts that fit none, or have no letter, go."""
    model = fit_languages(docs, "doc_id", "text", "lang")
    return docs.where(model.predict(F.col("text"))["fits"])


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, one without an id only if no other has one.

    Rows are told apart by their places in the files that ``docs`` is read from,
    and only those of the rows to remove are joined.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__file", "__row")
    groups = near_duplicate_groups(placed.select(order.alias("__order"), "text"), "__order")
    others = groups.where(F.col("__order") != F.col("component_id")).select("__order.__file", "__order.__row")
    return placed.join(others, ["__file", "__row"], "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids, each checked by decoding it."""
    return with_pieces(docs, PieceCodec(read_resource("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_first_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
