"""Statistical models of the commission: regression lines, trends, clusters, return odds.

Closed-form fits are built from Spark's mergeable moment aggregates
(``covar_pop``, ``var_pop``, ``avg``), so a fit per group is one aggregation.
Iterative models (k-means, logistic regression) use Spark MLlib, which trains
on the distributed DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.commission import DEFAULT_TYPES, OperationTypes
from ledgerlens.operators.ledger import (
    ReportWindow,
    counted_rows,
    latest_day,
    report_window,
    window_facts,
    with_row_metrics,
)
from ledgerlens.operators.lookups import match_rows
from ledgerlens.sources.tables import LedgerTables


def _window(tables, window, days):
    return window if window is not None else report_window(tables.operations, days)


def payout_rate_model_by_category(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per category, the least-squares line ``payout = intercept + slope * retail`` over window sales.

    ``implied_rate = (1 - slope) * 100`` is the marginal commission; ``r2`` is
    the share of payout variance the line explains (NULL without variance).
    """
    f = window_facts(tables.operations, _window(tables, window, days), types).where(
        (F.col("supplier_oper_name") == types.sale) & (F.col("retail") > 0) & F.col("payout").isNotNull()
    )
    g = f.groupBy("subject_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("retail").alias("lo"), F.max("retail").alias("hi"),
        F.covar_pop("retail", "payout").alias("cxy"),
        F.var_pop("retail").alias("vx"), F.var_pop("payout").alias("vy"),
        F.avg("retail").alias("mx"), F.avg("payout").alias("my"),
    ).where(F.col("lo") < F.col("hi"))
    slope = F.col("cxy") / F.col("vx")
    return g.select(
        "subject_name", "n_rows", slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
        ((F.lit(1.0) - slope) * F.lit(100.0)).alias("implied_rate"),
    )


#: Days after which a day counts half as much in a forecast.
HALF_LIVES = (7, 21, 63)
#: Weekly pattern and level are told apart as if each weekday had so many more average lines.
STEADY_LINES = 20
FORECAST_METHODS = ["mean", "trend", *[f"{kind} {h}" for h in HALF_LIVES for kind in ("level", "weekly")]]
#: For ledgers too short to compare methods on.
DEFAULT_METHOD = "level 21"


def _daily_rates(tables: LedgerTables, types: OperationTypes) -> DataFrame:
    """Mean rate ``rk`` of each product and day with sales or returns, and ``n``, the lines behind it."""
    f = with_row_metrics(counted_rows(tables.operations, types), types).where(types.is_sale_or_return("supplier_oper_name"))
    p = f.groupBy("barcode", "op_day").agg(F.sum("rk").alias("rk_sum"), F.count("rk").alias("n"))
    m = match_rows(tables.barcode_match).select("barcode", "qr")
    daily = p.where("n > 0").join(m, "barcode").groupBy("qr", "op_day").agg(F.sum("rk_sum").alias("rk_sum"), F.sum("n").alias("n"))
    return daily.select("qr", "op_day", (F.col("rk_sum") / F.col("n")).alias("rk"), "n")


def _forecasts(daily: DataFrame, origins: list[dt.date], horizon: int) -> DataFrame:
    """What each method forecasts for each product from each origin, knowing the days up to it only."""
    seen = daily.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins]))).where("op_day <= origin")
    t = F.datediff("op_day", "origin").cast("double")
    sums = {"days": F.lit(1), "r": F.col("rk"), "t": t, "tt": t * t, "tr": t * F.col("rk")}
    for h in HALF_LIVES:
        weight = F.col("n") * F.pow(F.lit(2.0), t / h)
        sums |= {f"w{h}": weight, f"wr{h}": weight * F.col("rk")}
    by_weekday = seen.groupBy("qr", "origin", F.weekday("op_day").alias("weekday")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], F.min("rk").alias("least"), F.max("rk").alias("most")
    )
    smoothed = [f"{kind}{h}" for h in HALF_LIVES for kind in ("w", "wr")]
    # At most seven entries for each product and origin.
    week = F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(*smoothed).alias("sums"))))
    fit = by_weekday.groupBy("qr", "origin").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("least").alias("least"), F.max("most").alias("most"), week.alias("week")
    )
    c = F.col
    spread = c("days") * c("tt") - c("t") * c("t")
    slope = F.when(spread > 0, (c("days") * c("tr") - c("t") * c("r")) / spread).otherwise(0.0)
    ahead = fit.withColumn("slope", slope).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("day", F.date_add("origin", c("h"))).withColumn("same", F.element_at("week", F.weekday("day")))
    rates = [c("r") / c("days"), (c("r") - c("slope") * c("t")) / c("days") + c("slope") * c("h")]
    for h in HALF_LIVES:
        level = c(f"wr{h}") / c(f"w{h}")
        off = (c(f"same.wr{h}") - level * c(f"same.w{h}")) / (c(f"same.w{h}") + STEADY_LINES)
        rates += [level, level + F.coalesce(off, F.lit(0.0))]
    room = (c("most") - c("least")) / 2
    plausible = F.transform(F.array(*rates), lambda x: F.least(F.greatest(x, c("least") - room), c("most") + room))
    return ahead.select("qr", "origin", "day", plausible.alias("rates"), "slope", c("days").cast("long").alias("n_days"))


def commission_rate_forecast(
    tables: LedgerTables, horizon: int = 7, held_out_weeks: int = 4, types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Forecast each product's daily mean real commission rate for the next ``horizon`` days.

    Several methods are tried on the last ``held_out_weeks`` weeks, each
    forecast from the days before it, and the one with the least mean error over
    all products is used: the plain mean of all days, a straight trend, or a
    level in which older days count less and less, alone or with the product's
    own weekly pattern. No forecast lies further outside the rates that the
    product has had than half their range.

    Beside the forecast: trend_per_day (0 unless the trend is used), n_days
    (days with sales or returns), the method, its mean error on the held-out
    weeks and that of the plain mean, both NULL if the ledger is too short.
    """
    end = latest_day(tables.operations)
    daily = _daily_rates(tables, types)
    origins = [end - dt.timedelta(weeks=i) for i in range(held_out_weeks + 1)]
    all_forecasts = _forecasts(daily, origins, horizon)
    actual = daily.select("qr", F.col("op_day").alias("day"), "rk")
    tried = all_forecasts.where(F.col("origin") < F.lit(end)).select("qr", "day", F.posexplode("rates").alias("method", "rate"))
    errors = tried.join(actual, ["qr", "day"]).groupBy("method").agg(F.avg(F.abs(F.col("rate") - F.col("rk"))).alias("error"))
    best = errors.agg(
        F.min_by("method", F.struct("error", "method")).alias("best"), F.min("error").alias("held_out_error"),
        F.max(F.when(F.col("method") == 0, F.col("error"))).alias("plain_mean_error"),
    )
    number = F.coalesce("best", F.lit(FORECAST_METHODS.index(DEFAULT_METHOD))) + 1
    method = F.element_at(F.array(*map(F.lit, FORECAST_METHODS)), number)
    chosen = best.select(number.alias("best"), method.alias("method"), "held_out_error", "plain_mean_error")
    ahead = all_forecasts.where(F.col("origin") == F.lit(end)).crossJoin(F.broadcast(chosen))
    return ahead.select(
        "qr", "day", F.element_at("rates", F.col("best")).alias("rk_forecast"),
        F.when(F.col("method") == "trend", F.col("slope")).otherwise(0.0).alias("trend_per_day"),
        "n_days", "method", "held_out_error", "plain_mean_error",
    )


def product_rate_profiles(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 30,
    types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Per ``qr`` with sales or returns: mean rate, mean discount, return rate over the window."""
    f = window_facts(tables.operations, _window(tables, window, days), types).where(
        types.is_sale_or_return("supplier_oper_name")
    )
    p = f.groupBy("barcode").agg(
        F.sum("rk").alias("rk_sum"), F.count("rk").alias("rk_n"),
        F.sum("spp_prc").alias("spp_sum"), F.count("spp_prc").alias("spp_n"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("supplier_oper_name") == types.return_, F.lit(1))).alias("n_ret"),
    )
    m = match_rows(tables.barcode_match).select("barcode", "qr")
    q = p.join(m, "barcode").groupBy("qr").agg(*[F.sum(c).alias(c) for c in
                                                  ["rk_sum", "rk_n", "spp_sum", "spp_n", "n", "n_ret"]])
    return q.select(
        "qr",
        F.coalesce(F.col("rk_sum") / F.when(F.col("rk_n") > 0, F.col("rk_n")), F.lit(0.0)).alias("avg_rk"),
        F.coalesce(F.col("spp_sum") / F.when(F.col("spp_n") > 0, F.col("spp_n")), F.lit(0.0)).alias("avg_spp"),
        (F.col("n_ret") / F.col("n")).alias("return_rate"),
    )


def product_rate_clusters(
    tables: LedgerTables, k: int = 4, seed: int = 7, window: ReportWindow | None = None,
    days: int = 30, types: OperationTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Cluster products by their standardized rate profile with MLlib k-means.

    Returns each product's profile, its ``cluster`` and its distance to the
    cluster centre in standardized units.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = product_rate_profiles(tables, window, days, types)
    features = ["avg_rk", "avg_spp", "return_rate"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(profiles)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    from pyspark.ml.functions import vector_to_array

    vec = vector_to_array("features")
    chosen = centre[F.col("cluster")]
    dist = F.sqrt(F.aggregate(
        F.sequence(F.lit(0), F.lit(len(features) - 1)), F.lit(0.0),
        lambda acc, i: acc + F.pow(vec[i] - chosen[i], 2),
    ))
    return scored.select("qr", *features, F.col("cluster").cast("int"), dist.alias("distance"))


# Names MLlib gives the assembled feature slots, and the term each one reports.
_FEATURE_TERMS = {"spp": "spp_prc", "log_price": "log_retail"}
_CATEGORY_SLOT = "cat_vec_"


def _feature_terms(metadata: dict) -> list[str]:
    """Term names of the assembled feature vector, slot by slot, from its ML metadata.

    The one-hot block carries a slot for categories unseen at training time,
    so slots are named from the metadata, never counted from the labels.
    """
    attrs = metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    terms = []
    for _, name in slots:
        if name.startswith(_CATEGORY_SLOT):
            terms.append("category=" + name[len(_CATEGORY_SLOT):])
        else:
            terms.append(_FEATURE_TERMS.get(name, name))
    return terms


def return_likelihood_model(
    tables: LedgerTables, window: ReportWindow | None = None, days: int = 90,
    types: OperationTypes = DEFAULT_TYPES, seed: int = 11, train_fraction: float = 0.8,
) -> DataFrame:
    """Logistic regression of "this sale-or-return line is a return" on category, discount and price.

    Trained with MLlib on a random ``train_fraction`` of the lines of the
    last ``days`` days and scored on the rest. Returns one row per model
    term (category indicators, discount, log price, intercept) with its
    coefficient and the odds ratio, plus the held-out area under the ROC curve
    and the lines used, repeated on every row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    w = window if window is not None else report_window(tables.operations, days)
    f = window_facts(tables.operations, w, types).where(
        types.is_sale_or_return("supplier_oper_name") & (F.col("retail") > 0)
    ).select(
        (F.col("supplier_oper_name") == types.return_).cast("double").alias("label"),
        # MLlib names one-hot slots after the category text, which may not be empty.
        F.when(F.col("subject_name") == "", F.lit("(blank)")).otherwise(F.col("subject_name"))
        .alias("subject_name"),
        F.coalesce("spp_prc", F.lit(0.0)).alias("spp"),
        F.log1p("retail").alias("log_price"),
    ).persist()
    train, test = f.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
    indexer = StringIndexer(inputCol="subject_name", outputCol="cat_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        indexer,
        OneHotEncoder(inputCol="cat_idx", outputCol="cat_vec", dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=["cat_vec", "spp", "log_price"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    lr = model.stages[-1]
    coef = list(lr.coefficients.toArray())
    names = _feature_terms(scored.schema["features"].metadata)
    if len(names) != len(coef):
        raise ValueError(f"{len(coef)} coefficients for {len(names)} named features")
    rows = [(n, float(b)) for n, b in zip(names, coef)] + [("intercept", float(lr.intercept))]
    n_train, n_test = train.count(), test.count()
    f.unpersist()
    spark = tables.spark
    terms = spark.createDataFrame(rows, "term string, coefficient double")
    return terms.select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio"),
        F.lit(auc).alias("holdout_auc"), F.lit(n_train).alias("n_train"), F.lit(n_test).alias("n_test"),
    )
