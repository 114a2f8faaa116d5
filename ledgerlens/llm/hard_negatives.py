"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

All vectors are packed into an R-tree by sorting and tiling: rows are dealt to
tiles by cuts along one coordinate after another, found on a bounded sample,
and each tile is cut into pages in the same way. The bounding box of a page
gives an interval for the inner product with an anchor. Pages are taken from a
queue, the most promising first, and left out if their interval misses the
scores that an anchor looks for or lies strictly below its worst result so far.

Anchors are searched in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

#: Rows of a page, the leaves of the tree.
PAGE_ROWS = 64
#: Cuts from the root to a tile, and rows sampled to find them.
TILE_CUTS = 10
SAMPLED_ROWS = 20_000
#: Rows of one file of packed rows, and the most files.
FILE_ROWS, MOST_FILES = 8_192, 64
#: Anchors that are searched together; more take more passes over the rows.
BLOCK_ANCHORS = 20_000
#: Integers up to here are exact as doubles.
EXACT = 2**53
LEAST, MOST = -(2**63), 2**63 - 1
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningParameters:
    """What counts as a hard negative.

    Each anchor's ``positives`` best rows of its own label count; for each, the
    ``negatives`` best rows of other labels whose score is from least_percent
    to most_percent of the positive's. Components are multiplied by ``scale``
    and rounded down, so that scores are whole numbers.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def to_matrix(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == dimensions).all():
        return flat.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = flat
    return matrix


def is_exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether doubles hold the inner products of these vectors, and all sums on the way, exactly."""
    return a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number vectors; those beyond 64 bits count as the nearest number within."""
    if is_exact(a, b):
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), LEAST, MOST).astype(np.int64)


class Tiling:
    """Cuts that deal vectors to 2**TILE_CUTS tiles of about equal size, each along the widest coordinate."""

    def __init__(self, sample: np.ndarray):
        self.axes, self.values = np.zeros(2**TILE_CUTS - 1, np.int64), np.zeros(2**TILE_CUTS - 1)
        parts = [np.arange(len(sample))]
        for at in range(len(self.axes)):
            rows = parts[at]
            if len(rows):
                self.axes[at] = axis = int(np.ptp(sample[rows], axis=0).argmax())
                self.values[at] = np.median(sample[rows, axis])
            beyond = sample[rows, self.axes[at]] >= self.values[at]
            parts += [rows[~beyond], rows[beyond]]

    def tiles(self, matrix: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(matrix), np.int64), np.arange(len(matrix))
        for _ in range(TILE_CUTS):
            at = 2 * at + 1 + (matrix[rows, self.axes[at]] >= self.values[at])
        return at - len(self.axes)


def pages(matrix: np.ndarray) -> list[np.ndarray]:
    """Rows cut into full pages: sorted and halved along the widest coordinate again and again."""
    done, open_parts = [], [np.arange(len(matrix))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= PAGE_ROWS:
            done.append(rows)
            continue
        axis = np.ptp(matrix[rows], axis=0).argmax()
        rows = rows[np.argsort(matrix[rows, axis], kind="stable")]
        half = -(-len(rows) // (2 * PAGE_ROWS)) * PAGE_ROWS
        open_parts += [rows[half:], rows[:half]]
    return done


class Search:
    """Searches for the best rows whose score lies in a range, and what each has found so far.

    ``owner`` is the anchor of each search; ``same`` tells whether rows of the
    anchor's own label are wanted, the anchor left out, or those of any other.
    """

    def __init__(self, ids, labels, matrix, owner, low, high, same: bool, wanted: int):
        self.ids, self.labels, self.matrix = ids, labels, matrix
        self.owner, self.low, self.high, self.same = owner, low, high, same
        self.scores = np.full((len(owner), wanted), LEAST, np.int64)
        self.found = np.full((len(owner), wanted), MOST, np.int64)
        self.any = np.zeros((len(owner), wanted), bool)

    def read(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray) -> None:
        """Look through rows for better ones."""
        leaves = pages(matrix)
        lowest = np.stack([matrix[rows].min(axis=0) for rows in leaves])
        highest = np.stack([matrix[rows].max(axis=0) for rows in leaves])
        up, down = np.maximum(self.matrix, 0), np.minimum(self.matrix, 0)
        greatest, least = up @ highest.T + down @ lowest.T, up @ lowest.T + down @ highest.T
        if not is_exact(self.matrix, matrix):
            room = 1e-9 * np.abs(self.matrix) @ np.maximum(np.abs(lowest), np.abs(highest)).T
            greatest, least = greatest + room, least - room
        queue = [(-greatest[:, i].max(initial=-np.inf), i) for i in range(len(leaves))]
        heapq.heapify(queue)
        while queue:
            _, leaf = heapq.heappop(queue)
            top, bottom = greatest[self.owner, leaf], least[self.owner, leaf]
            open_searches = np.flatnonzero((top >= self.low) & (bottom <= self.high) & (top >= self.scores[:, -1]))
            if len(open_searches):
                rows = leaves[leaf]
                self._score(open_searches, ids[rows], labels[rows], matrix[rows])

    def _score(self, searches: np.ndarray, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray) -> None:
        anchors, place = np.unique(self.owner[searches], return_inverse=True)
        scores = inner_products(self.matrix[anchors], matrix)
        alike = self.labels[anchors][:, None] == labels
        allowed = alike & (self.ids[anchors][:, None] != ids) if self.same else ~alike
        scores, allowed = scores[place], allowed[place]
        fits = allowed & (scores >= np.maximum(self.low[searches], self.scores[searches, -1])[:, None]) & (scores <= self.high[searches][:, None])
        better = np.flatnonzero(fits.any(axis=1))
        if not len(better):
            return
        changed, fits = searches[better], fits[better]
        all_scores = np.concatenate([self.scores[changed], np.where(fits, scores[better], LEAST)], axis=1)
        all_ids = np.concatenate([self.found[changed], np.where(fits, ids, MOST)], axis=1)
        any_row = np.concatenate([self.any[changed], fits], axis=1)
        # Best score first, then the smallest id; ~x turns the order around and can't overflow.
        order = np.lexsort((all_ids, ~all_scores, ~any_row), axis=-1)[:, : self.scores.shape[1]]
        pick = np.arange(len(changed))[:, None], order
        self.scores[changed], self.found[changed], self.any[changed] = all_scores[pick], all_ids[pick], any_row[pick]


def usable(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """Rows that take part (vec_id, label, vector): all but those with something missing or a component that isn't finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd)
    return rows.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))


def pack(rows: DataFrame, n_rows: int, dimensions: int, scale: int, path: str) -> DataFrame:
    """Write the rows to ``path`` in the order of their tiles, and read them back."""
    sample = rows.select("vector").sample(min(1.0, SAMPLED_ROWS / n_rows), seed=3).toArrow()["vector"].combine_chunks()
    tiling = rows.sparkSession.sparkContext.broadcast(Tiling(to_matrix(sample, dimensions, scale)))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = tiling.value.tiles(to_matrix(batch["vector"], dimensions, scale))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tiles)], [*batch.schema.names, "tile"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    files = min(MOST_FILES, -(-n_rows // FILE_ROWS))
    # Ids tell equal vectors apart, so that masses of them don't meet in one file.
    dealt = rows.mapInArrow(tiled, f"{kinds}, tile long").repartitionByRange(files, "tile", "vec_id")
    dealt.sortWithinPartitions("tile", "vec_id").drop("tile").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def best_rows(packed: DataFrame, search: Search, dimensions: int, scale: int) -> DataFrame:
    """The best rows of each search: its number, vec_id, score and rank from 1."""
    shared = packed.sparkSession.sparkContext.broadcast(search)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own = Search(own.ids, own.labels, own.matrix, own.owner, own.low, own.high, own.same, own.scores.shape[1])
        for batch in batches:
            if batch.num_rows:
                own.read(batch["vec_id"].to_numpy(), np.array(batch["label"].to_pylist()), to_matrix(batch["vector"], dimensions, scale))
        number, place = np.nonzero(own.any)
        columns = [number, own.found[number, place], own.scores[number, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["search", "vec_id", "score"])

    parts = packed.mapInArrow(searched, "search long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= search.scores.shape[1])


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, p: MiningParameters = MiningParameters(),
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives for each positive of each anchor.

    One row for each anchor, positive and negative: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score. Scores are
    inner products; equal ones go by the smaller id. Rows without an id, label
    or vector, or with a missing or infinite component, take no part. Repeated
    rows count each. A positive without a fitting negative gives no row.
    ``is_anchor`` tells anchors by the columns vec_id and label.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, label, vector)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions"), F.count(F.when(is_anchor, 1)).alias("anchors")).first()
    if not size.anchors:
        return spark.createDataFrame([], RESULT)
    folder, blocks = scratch_path(spark, "hard-negatives"), -(-size.anchors // BLOCK_ANCHORS)
    packed = pack(rows, size.n, size.dimensions, p.scale, f"{folder}/rows")
    for block in range(blocks):
        anchors = packed.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        if anchors.num_rows:
            found = _block_negatives(packed, anchors, size.dimensions, p)
            found.write.parquet(f"{folder}/found/{block}")
    return spark.read.schema(RESULT).option("recursiveFileLookup", "true").parquet(f"{folder}/found")


def _block_negatives(packed: DataFrame, anchors: pa.Table, dimensions: int, p: MiningParameters) -> DataFrame:
    ids, labels = anchors["vec_id"].to_numpy(), np.array(anchors["label"].to_pylist())
    matrix = to_matrix(anchors["vector"].combine_chunks(), dimensions, p.scale)
    everything = np.full(len(ids), LEAST), np.full(len(ids), MOST)
    search = Search(ids, labels, matrix, np.arange(len(ids)), *everything, True, p.positives)
    positives = best_rows(packed, search, dimensions, p.scale).toPandas()
    scores = positives["score"].tolist()
    low = np.array([-(-p.least_percent * s // 100) for s in scores], np.int64)
    high = np.array([p.most_percent * s // 100 for s in scores], np.int64)
    search = Search(ids, labels, matrix, positives["search"].to_numpy(), low, high, False, p.negatives)
    numbered = positives.assign(anchor_id=ids[positives["search"]], search=range(len(positives)))
    numbered = numbered.rename(columns={"vec_id": "positive_id", "score": "positive_score"}).drop(columns="rank")
    kinds = "search long, positive_id long, positive_score long, anchor_id long"
    numbered = packed.sparkSession.createDataFrame(numbered, kinds)
    negatives = best_rows(packed, search, dimensions, p.scale)
    return negatives.join(F.broadcast(numbered), "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
