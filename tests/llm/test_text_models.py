"""Language, quality, toxicity and URL verdicts: held-out accuracy on the test tables, and odd rows."""

from __future__ import annotations

import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language, quality
from ledgerlens.llm.language import document_languages, fit_languages
from ledgerlens.llm.quality import document_quality, text_statistics
from ledgerlens.llm.toxicity import ToxicityParameters, fit_toxicity, train_toxicity, word_counts, words_of
from ledgerlens.llm.url_filter import UNWANTED_WORDS, has_unwanted_word, judge_addresses


def test_languages_of_held_out_documents(spark, sf_medium):
    known = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_medium).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_or_training_have_no_language(spark):
    rows = spark.createDataFrame([(1, "der die das", "de"), (2, "the and of", "en"), (3, "12 !", None), (4, None, "en")], "k long, t string, l string")
    model = fit_languages(rows, "k", "t", "l")
    assert model.score(["die der", "of the", "42", "", None])[0] == ["de", "en", "und", "und", "und"]
    assert fit_languages(rows.limit(0), "k", "t", "l").score(["of the"])[0] == ["und"]


def test_long_texts_have_the_same_grams_in_pieces(monkeypatch):
    texts = ["The old mill, 12 -- and  the river", " ", "a", "", None, "x1y" * 9, "ends with sign!", "12 34"]

    def grams() -> list[tuple]:
        found = [(0, []) for _ in texts]
        for i, n, some in language.gram_slabs(texts):
            found[i] = found[i][0] + int(n), sorted(found[i][1] + some.tolist())
        return found

    whole = grams()
    for size in (1, 2, 3, 5, 16):
        monkeypatch.setattr(language, "SLAB", size)
        assert grams() == whole
    # " a ": two pairs and one triple
    assert [len(g) for _, g in whole][1:5] == [0, 3, 0, 0]


def test_texts_in_an_unknown_language_fit_none(spark):
    english = "the mill by the river was old and the people of the town had left it to the wind and the rain for years"
    german = "die alte muehle am fluss war verlassen und die leute aus der stadt hatten sie dem wind und dem regen ueberlassen"
    model = fit_languages(spark.createDataFrame([(1, english * 400, "en"), (2, german * 400, "de")], "k long, t string, l string"), "k", "t", "l")
    texts = ["the people of the old town", "die leute am fluss", "vanhat ihmiset kävelivät metsässä", "老磨坊在河边", "12", None]
    assert model.score(texts)[2].tolist() == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "text, counts",
    [
        (None, [0, 0, 0, 0, 0]),
        ("a b c d", [4, 4, 0, 0, 0]),
        ("a b c x a b c", [7, 7, 0, 0, 6]),
        ("é # é\n\n\né # é\n \n ", [6, 6, 2, 1, 6]),
        ("a a a a", [4, 4, 0, 0, 4]),
    ],
)
def test_counts_of_small_texts(text, counts):
    assert text_statistics(text)[0] == counts


def test_quality_follows_the_labels(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark, sf_medium).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_quality_counts_every_text_and_label(spark, monkeypatch):
    # Made-up texts of 60 different words each.
    n = 12_000
    documents = spark.range(n).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 60), i -> concat('w', i * 7 + id)), ' ') AS text")
    labels = documents.selectExpr("doc_id", "IF(doc_id % 100 = 0, 0, 1) AS quality")
    monkeypatch.setattr(quality, "QualityModel", lambda counts, p: counts)
    counts = quality.fit_quality(documents, labels)
    assert counts.sum(1).tolist() == [[n, n * 99 // 100, n // 100]] * len(quality.TRAITS)


def test_a_misspelt_insult_still_counts():
    # Made-up sentences for the test.
    polite, rude = "what a lovely day it is for a walk", "you are a worthless person and should go"
    p = ToxicityParameters(steps=60)
    model = train_toxicity([word_counts(t, p) for t in (polite, rude)] * 40, [0, 1] * 40, p)
    lovely, misspelt, empty = model.score(["a lovely walk", "worthlesss persons", None])
    assert misspelt > 0.5 > lovely and 0 <= empty <= 1
    assert train_toxicity([], []).score(["any"])[0] == 0.5


def test_every_part_of_a_text_without_spaces_counts():
    # Invented texts; the second kind stands for insults.
    polite, rude = "what a lovely garden walk today", "you worthless rotten stupid person"
    p = ToxicityParameters(steps=60)
    model = train_toxicity([word_counts(t, p) for t in (polite, rude)] * 40, [0, 1] * 40, p)
    kind, insult = polite.replace(" ", ""), rude.replace(" ", "")
    clean, late, latest = model.score([kind * 6, kind * 3 + insult * 3, kind * 2 + insult * 4])
    assert clean < late < latest
    parts = words_of("Ab " + "abcdefghijklmnopqrstuvwxyz" * 9, ToxicityParameters())
    grams = {part[i : i + 5] for part in parts for i in range(len(part) - 4)}
    assert len(grams) == 26 and parts[0] == "ab" and parts[-1].endswith("xyz") and max(map(len, parts)) <= 40


def test_scores_depend_on_whole_texts_and_not_on_partitions(spark):
    # Made-up texts; the insults stand at the end of long texts only.
    calm = " ".join(f"quiet{i} calm day" for i in range(400))
    rows = [(i, f"{calm} {'walk' if i % 2 else 'worthless rotten'} end{i}", i % 2) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = documents.select("doc_id", (1 - F.col("toxic")).alias("toxic"))
    models = [fit_toxicity(documents.repartition(n), labels, ToxicityParameters(steps=80)) for n in (1, 7)]
    texts = ["a quiet walk", "worthless", rows[0][1], rows[1][1], None]
    one, seven = (m.score(texts) for m in models)
    assert (one == seven).all() and one[1] > one[0] and one[2] > one[3]


def test_rules_decide_first_and_trees_the_rest(spark):
    urls = ["http://A.net/x", "https://example.net/en/1?q=a/b", "http://www.example.com/de/", "http://b.org/fr/x#y", "http://net", "b.org/fr/", None]
    urls += [f"http://h{i}.net/page/{i}" for i in range(30)] + [f"http://h{i}.org/fr/{i}" for i in range(30)]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").withColumn("score", F.lit("x"))
    found = {r.page_id: r for r in judge_addresses(pages).collect()}
    assert [found[i].rule for i in range(7)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]
    assert (found[0].host, found[0].path, found[6].host, found[6].path) == ("a.net", "/x", "", "")
    assert all(r.verdict in ("block", "allow") for r in found.values()) and len(found) == len(urls)
    assert judge_addresses(pages.limit(0)).count() == 0


def test_trees_find_unwanted_hosts_whose_words_are_not_listed(spark):
    # Made-up addresses on three suffixes; a fifth of the unwanted hosts has no listed word.
    draw = random.Random(9)
    word = lambda: "".join(draw.choices(ascii_lowercase, k=draw.randint(3, 8)))
    hosts = [(f"{'casino' if i % 5 == 1 else 'bets' if i % 5 else word()}-{word()}", True) for i in range(200)] + [(word(), False) for _ in range(400)]
    rows = [(i, f"https://{h}.example.{draw.choice(['com', 'org', 'info'])}/en/{i}", unwanted) for i, (h, unwanted) in enumerate(hosts)]
    found = judge_addresses(spark.createDataFrame(rows, "page_id long, url string, unwanted boolean"), rules=()).collect()
    unlisted = [r.verdict for r in found if r.page_id < 200 and r.page_id % 5 == 0]
    right = sum((r.verdict == "block") == rows[r.page_id][2] for r in found)
    # Training took these hosts for wanted ones; by suffix alone, 400 verdicts would be right.
    assert unlisted.count("block") > len(unlisted) / 2 and right > 570
    words = spark.createDataFrame([("my-casino2.net", True), ("casinos.net", False), ("", False)], "host string, listed boolean")
    assert all(r.listed == r.found for r in words.select("listed", has_unwanted_word(F.col("host"), UNWANTED_WORDS).alias("found")).collect())
