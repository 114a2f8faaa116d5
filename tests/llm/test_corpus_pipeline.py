"""Each stage of the corpus pipeline on odd rows, and the whole of it on the test tables."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, __note string"


def _prose(seed: int, n: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n))


def _stored(spark, rows, files: int = 3):
    path = f"{tempfile.mkdtemp(prefix='ledgerlens-corpus-')}/docs"
    rows = [(i, t, None, "s", 0, note) for i, t, note in rows]
    spark.createDataFrame(rows, DOCUMENTS).repartition(files).write.parquet(path)
    return spark.read.parquet(path)


def _notes(df) -> list[str]:
    return sorted(r["__note"] for r in df.collect())


def test_one_row_of_each_group_stays(spark):
    a, b, c = _prose(1), _prose(2), _prose(3)
    docs = _stored(spark, [
        (7, a, "a"), (7, a, "a"), (7, a.upper(), "a"), (9, a, "copy"),  # an id three times
        (None, b, "b"), (None, b, "b"), (None, c, "copy"), (5, c, "c"), (4, None, "empty"), (6, "", "copy"),
    ])
    kept = pipeline.keep_first_of_near_duplicates(spark, docs, "")
    assert _notes(kept) == ["a", "b", "c", "empty"] and kept.columns == docs.columns
    assert pipeline.keep_first_of_near_duplicates(spark, _stored(spark, []), "").collect() == []


def test_leaks_go_with_or_without_an_id(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlens-corpus-")
    items = [(1, _prose(4, 30), "x"), (2, None, "x")]
    spark.createDataFrame(items, "item_id long, text string, doc_id string").write.parquet(f"{folder}/benchmark.parquet")
    leaking = f"{_prose(5)} {items[0][1]} {_prose(6)}"
    docs = _stored(spark, [(1, leaking, "leak"), (None, leaking, "leak"), (1, _prose(7), "clean"), (None, _prose(8), "clean"), (3, None, "empty")])
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert _notes(kept) == ["clean", "clean", "empty"] and kept.columns == docs.columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, sf_small, folder):
    source = sf_small.replace("sf0.001", folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in pipeline.STAGES:
        path = tempfile.mkdtemp(prefix="ledgerlens-corpus-") + "/out"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
        assert 0 < docs.count() <= before and docs.columns[: len(columns)] == columns, name
        before = docs.count()
    assert len(docs.columns) > len(columns)
