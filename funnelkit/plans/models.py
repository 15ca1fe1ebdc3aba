"""Behaviour segments and predictive scores trained with Spark MLlib.

Features are Spark aggregates (:mod:`funnelkit.operators.features`); the
models are MLlib estimators, which train by distributed passes over the
feature rows (each pass is a partial aggregate of gradients or cluster
sums), so only model coefficients or centres ever reach the driver.

Train/score splits are by time: a model learns from the earlier part of the
table and scores every row, and the ``split`` column tells which rows it saw.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once
from funnelkit.operators import features as ft
from funnelkit.sources import tables

SESSION_KEYS = list(ft.SESSION_KEYS)


def _log1p(c: str) -> Column:
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def time_cutoff(df: DataFrame, date_col: str, fraction: float) -> str | None:
    """The date below which about ``fraction`` of the rows lie (approximate quantile; one value to the driver)."""
    days = df.select(F.unix_date(F.col(date_col)).cast("double").alias("d")).where(F.col("d").isNotNull())
    q = days.approxQuantile("d", [fraction], 0.001)
    if not q:
        return None
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=int(q[0]))).isoformat()


def _with_split(df: DataFrame, date_col: str, cutoff: str | None) -> DataFrame:
    if cutoff is None:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn("split", F.when(F.col(date_col) < F.to_date(F.lit(cutoff)), F.lit("train"))
                         .otherwise(F.lit("score")))


# --------------------------------------------------------------------------- behaviour segments

CLUSTER_FEATURES = ("page_views", "pages", "duration_s", "engagement_s")


def session_behaviour_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 7,
                               max_iter: int = 30) -> DataFrame:
    """Segment sessions by k-means over log depth, duration, engagement and the purchase flag.

    Features are log-scaled and standardised. Segment numbers are ordered by
    the centre's total standardised activity, so segment 0 is the least
    engaged and the numbering is stable across runs with the same data.
    """
    sessions = checkpoint_once(ft.session_behaviour(tables.web_events(spark, root)))  # each fitting step reads them
    prepared = sessions.select("*", *[_log1p(c).alias(f"_l_{c}") for c in CLUSTER_FEATURES],
                               F.col("purchased").cast("double").alias("_l_purchased"))
    inputs = [f"_l_{c}" for c in CLUSTER_FEATURES] + ["_l_purchased"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ]).fit(prepared)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(sum(centres[i])), i))
    rank = {cluster: position for position, cluster in enumerate(order)}
    relabel = F.element_at(F.array(*[F.lit(rank[i]) for i in range(len(centres))]), F.col("_cluster") + 1)
    return (model.transform(prepared)
            .select(*SESSION_KEYS, "session_date", "page_views", "pages", "counted_events", "duration_s",
                    "engagement_s", "purchased", relabel.alias("segment")))


# --------------------------------------------------------------------------- purchase propensity

PROPENSITY_NUMERIC = ("early_events", "early_page_views", "early_pages", "early_engagement_s",
                      *[f"early_{e}" for e in ft.EARLY_STEP_EVENTS])


def _classifier(numeric: list[str], categorical: list[str], passthrough: list[str], label: str,
                weight: str | None = None) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in categorical],
                            outputCols=[f"_o_{c}" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_n_{c}" for c in numeric] + passthrough
                                + [f"_o_{c}" for c in categorical], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_probability",
                            rawPredictionCol="_raw", predictionCol="_prediction", maxIter=100, regParam=0.01)
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def purchase_propensity_model(spark: SparkSession, root: str, window_seconds: int = 120,
                              train_fraction: float = 0.75, cutoff: str | None = None) -> DataFrame:
    """Score every session's purchase probability from its first ``window_seconds`` of behaviour.

    A logistic regression is trained on sessions dated before ``cutoff``
    (default: the date below which ``train_fraction`` of sessions start) and
    applied to every session. Features are the early counts (log-scaled),
    device category, first collected medium, start hour and whether the
    visitor is returning; no event at or after the first purchase is used.
    """
    sessions = checkpoint_once(ft.early_session_behaviour(tables.web_events(spark, root), window_seconds))
    prepared = sessions.select("*", *[_log1p(c).alias(f"_n_{c}") for c in PROPENSITY_NUMERIC],
                               F.col("returning").cast("double").alias("_n_returning"),
                               F.col("purchased").cast("double").alias("_label"),
                               F.coalesce(F.col("start_hour"), F.lit(-1)).cast("string").alias("start_hour_text"))
    cutoff = cutoff or time_cutoff(prepared, "session_date", train_fraction)
    split = _with_split(prepared, "session_date", cutoff)
    pipeline = _classifier(list(PROPENSITY_NUMERIC), ["device_category", "medium", "start_hour_text"],
                           ["_n_returning"], "_label")
    model = pipeline.fit(split.where(F.col("split") == "train"))
    return (model.transform(split)
            .select(*SESSION_KEYS, "session_date", "split", "device_category", "medium", "returning",
                    *PROPENSITY_NUMERIC, "purchased",
                    vector_to_array(F.col("_probability"))[1].alias("purchase_probability")))


# --------------------------------------------------------------------------- no-show risk

NO_SHOW_NUMERIC = ("lead_days", "nights", "rate_per_night", "rooms_in_order")
NO_SHOW_FLAGS = ("has_promo", "phone_promo", "corporate")


def no_show_risk_model(spark: SparkSession, root: str, train_fraction: float = 0.75,
                       cutoff: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Risk that a made booking ends as NO SHOW or NOT HONORED, from its booking attributes.

    Reservations (current version per ``resid``) with a recorded outcome
    and an arrival before ``cutoff`` (default: the ``train_fraction``
    quantile of arrival dates) train a class-balanced logistic regression;
    every such reservation is scored. ``at_risk`` marks scores at or above
    ``threshold``. Features: lead time, nights, rate per night and rooms in
    the order (log-scaled), promo, phone-agent promo and company flags,
    chain family, order channel, currency and arrival weekday.
    """
    rows = checkpoint_once(ft.reservation_features(tables.reservations(spark, root), tables.booking_orders(spark, root),
                                                   tables.hotel_chains(spark, root)))
    prepared = rows.select("*", *[_log1p(c).alias(f"_n_{c}") for c in NO_SHOW_NUMERIC],
                           *[F.col(c).cast("double").alias(f"_f_{c}") for c in NO_SHOW_FLAGS],
                           F.col("no_show").cast("double").alias("_label"),
                           F.col("arrival_weekday").cast("string").alias("weekday_text"))
    cutoff = cutoff or time_cutoff(prepared, "arrival_date", train_fraction)
    split = _with_split(prepared, "arrival_date", cutoff)
    train = split.where(F.col("split") == "train")
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("_label").alias("pos")).first()
    pos = float(counts.pos or 0.0)
    neg = float(counts.n) - pos
    # Class-balanced weights: each class carries half of the total weight.
    w_pos = (counts.n / (2.0 * pos)) if pos else 1.0
    w_neg = (counts.n / (2.0 * neg)) if neg else 1.0
    weighted = split.withColumn("_w", F.when(F.col("_label") == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    pipeline = _classifier(list(NO_SHOW_NUMERIC), ["family", "order_channel", "currency", "weekday_text"],
                           [f"_f_{c}" for c in NO_SHOW_FLAGS], "_label", weight="_w")
    model = pipeline.fit(weighted.where(F.col("split") == "train"))
    risk = vector_to_array(F.col("_probability"))[1]
    return (model.transform(weighted)
            .select("resid", "orderid", "propertycode", "family", "status", "arrival_date", "split",
                    *NO_SHOW_NUMERIC, *NO_SHOW_FLAGS, "order_channel", "no_show",
                    risk.alias("risk_score"), (risk >= F.lit(threshold)).alias("at_risk")))
