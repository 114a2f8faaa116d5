"""Which pages to block by their address: a few explicit rules, and trees for all other addresses.

A rule names a host and the start of a path. Addresses that no rule fits are
judged by gradient-boosted trees on traits of their spelling. The trees learn
from addresses that are labelled by the words in their hosts. As the words
themselves are no trait, the trees also find hosts that are spelt like these but
whose words nobody has listed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.sampling import bounded_sample
from ledgerlens.session import checkpoint_root

#: (verdict, host, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words by which the host of an unwanted page is known; addresses with one of them are labelled so for training.
UNWANTED_WORDS = tuple(
    "adult ads bet bets betting casino dating gambling loan loans pharmacy pills poker porn sex slots spam track tracker tracking viagra xxx".split()
)
#: Labelled addresses of each verdict that training reads, about.
TRAINING_ROWS = 2_500
TREES, DEPTH = 20, 4
#: Addresses that a leaf has at least, so that the trees don't learn single hosts.
LEAF_ROWS = 30
#: Rows of a made-up, average suffix that are added to each suffix's own.
SUFFIX_WEIGHT = 5
FEATURES = ("length", "host_length", "depth", "labels", "hyphens", "digits", "entropy", "parameters", "fragment", "suffix_blocked")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else ''."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else ''."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each character of a text, by how often its characters occur."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.greatest(F.length(text), F.lit(1))
    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def with_lexical_traits(pages: DataFrame) -> DataFrame:
    """``pages`` (with url, host and path) and all FEATURES but the last, which training adds; and the host's suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    return pages.withColumns(
        {
            "length": size,
            "host_length": F.length("host"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
            "labels": F.size(F.split("host", r"\.")),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(size, F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.size(F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda part: part != "")),
            "fragment": F.contains(url, F.lit("#")).cast("int"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def has_unwanted_word(host: Column, words: tuple[str, ...] = UNWANTED_WORDS) -> Column:
    """Whether one of the words stands in a host, between dots, hyphens or digits."""
    return F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, words)))


def judge_addresses(
    pages: DataFrame, rules=RULES, key: str = "page_id", url: str = "url", words: tuple[str, ...] = UNWANTED_WORDS
) -> DataFrame:
    """A verdict on every address: by the longest rule that fits, else by the trees.

    One row for each row of ``pages``: its key, host, path, rule (null if the
    trees decide), verdict (block or allow) and score, the trees' probability
    that it should be blocked. Missing addresses have an empty host and path.
    Where all hosts have one of ``words``, or none has, there is nothing to learn:
    addresses without a rule are allowed, with score 0.
    """
    checkpoint_root(pages.sparkSession)
    found = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    found = found.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    found = with_lexical_traits(found.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules)))
    labelled = found.where("host != ''").withColumn("blocked", has_unwanted_word(F.col("host"), words).cast("double"))
    sample = bounded_sample(labelled, "url", "blocked", TRAINING_ROWS).repartition(4).checkpoint()
    result = [F.col("key").alias(key), "host", "path", F.col("ruled.rule").alias("rule")]
    usual = sample.agg(F.avg("blocked"), F.count_distinct("blocked")).first()
    if usual[1] != 2:
        return found.select(*result, F.coalesce("ruled.verdict", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("score"))
    sample = sample.withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)))

    def suffix_shares(rows: DataFrame, *keys: str) -> DataFrame:
        # At most as many rows as training reads.
        share = (F.sum("blocked") + SUFFIX_WEIGHT * usual[0]) / (F.count("*") + SUFFIX_WEIGHT)
        return F.broadcast(rows.groupBy("suffix", *keys).agg(share.alias("suffix_blocked")))

    def assembled(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(rows.fillna({"suffix_blocked": usual[0]}))

    # In training, the share of a row's suffix comes from the other half, so that it doesn't tell the row's own label.
    other_half = suffix_shares(sample.withColumn("half", 1 - F.col("half")), "half")
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF_ROWS, stepSize=0.2, seed=5)
    trees = trees.fit(assembled(sample.join(other_half, ["suffix", "half"], "left")))
    scored = trees.transform(assembled(found.join(suffix_shares(sample), "suffix", "left"))).withColumn("score", vector_to_array("probability")[1])
    learnt = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(*result, F.coalesce("ruled.verdict", learnt).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to block each page by its address: page_id, host, path, rule, verdict and score."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"))
