"""Shop reports: step funnels by source and by product, pages, buyers, baskets and recommendations."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once
from funnelkit.functions.exact import exact_money_sum, fixed_point, fixed_point_to_decimal, round_ratio
from funnelkit.operators.events import ORDER_COLUMNS, distinct_purchases
from funnelkit.operators.ranking import quantile_limits
from funnelkit.operators.sequences import consecutive_pairs, group_ends
from funnelkit.plans.paths import session_pages, user_identity_stitching
from funnelkit.plans.web import KEYS, _attributed_sessions
from funnelkit.sources import tables

# Shop steps in funnel order: event name and the column that counts it.
STEPS = {"view_item": "viewed", "add_to_cart": "carted", "begin_checkout": "checked_out", "purchase": "bought"}


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(28,2)"))


def attributed_step_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each shop step per session date and attributed source and medium, with rates and revenue.

    Each step stands alone, so a rate may exceed 1. Revenue is that of
    purchases with a positive value.
    """
    steps = ["viewed", "carted", "checked_out", "purchased"]
    sessions = _attributed_sessions(spark, root, "session_date", "purchase_image", *steps)
    touch = F.col("attributed_touch")
    return (sessions.groupBy("session_date", F.coalesce(touch["source"], F.lit("(direct)")).alias("source"),
                             F.coalesce(touch["medium"], F.lit("(none)")).alias("medium"))
            .agg(F.count("*").alias("sessions"), *[F.count_if(step).alias(step) for step in steps],
                 F.sum("purchase_image").alias("image"))
            .select("session_date", "source", "medium", "sessions", *steps,
                    round_ratio("carted", "viewed", 1, 4).alias("cart_rate"),
                    round_ratio("checked_out", "carted", 1, 4).alias("checkout_rate"),
                    round_ratio("purchased", "checked_out", 1, 4).alias("purchase_rate"),
                    _or_zero(fixed_point_to_decimal("image")).alias("revenue")))


def product_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that viewed, carted, checked out and bought each product, with units and revenue.

    Entries are first counted per product and session, so no distinct count
    is needed. Purchases outside a session count in units and revenue only.
    """
    entries = (tables.event_items(spark, root).select(*KEYS, "event_name", F.explode("items").alias("item"))
               .select(*KEYS, "event_name", "item.*").where("item_id is not null"))
    bought = F.col("event_name") == "purchase"
    earned = fixed_point("price_in_usd") * F.col("quantity").cast("decimal(20,0)")
    per_session = entries.groupBy("item_id", *KEYS).agg(
        F.max("item_name").alias("item_name"), *[F.max(F.col("event_name") == e).alias(c) for e, c in STEPS.items()],
        F.sum(F.when(bought, F.col("quantity"))).alias("units"), F.sum(F.when(bought, earned)).alias("image"))
    in_session = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    return (per_session.groupBy("item_id").agg(
        F.max("item_name").alias("item_name"), *[F.count_if(in_session & F.col(c)).alias(c) for c in STEPS.values()],
        F.count_if(in_session & F.col("viewed") & F.col("bought")).alias("both"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.sum("image").alias("image"))
        .select("item_id", "item_name", *STEPS.values(), round_ratio("both", "viewed", 1, 4).alias("buy_rate"), "units",
                _or_zero(fixed_point_to_decimal("image")).alias("revenue")))


def page_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Views, sessions, entrances, exits and mean seconds to the next view, for every page (query part removed).

    A view recorded twice counts once. The views are stored, since entrances,
    exits and times each read them in session order.
    """
    order = list(ORDER_COLUMNS)
    views = checkpoint_once(session_pages(spark, root).distinct())
    counts = (views.groupBy("page", *KEYS).agg(F.count("*").alias("n")).groupBy("page")
              .agg(F.sum("n").alias("views"), F.count("*").alias("sessions")))
    ends = group_ends(views, KEYS, order, F.col("page"))
    minute = F.floor(F.col("event_timestamp") / F.lit(60_000_000))
    steps = consecutive_pairs(views, KEYS, order, F.struct("page", "event_timestamp"), minute, "this", "next")
    parts = [
        counts,
        ends.groupBy(F.col("first").alias("page")).agg(F.count("*").alias("entrances")),
        ends.groupBy(F.col("last").alias("page")).agg(F.count("*").alias("exits")),
        steps.groupBy("this.page").agg(F.avg(F.col("next.event_timestamp") - F.col("this.event_timestamp")).alias("us")),
    ]
    pages = parts[0]
    for part in parts[1:]:
        pages = pages.join(part, "page", "left")
    pages = pages.na.fill(0, ["entrances", "exits"])
    return pages.select("page", "views", "sessions", "entrances", "exits", round_ratio("exits", "views", 1, 4).alias("exit_rate"),
                        (F.col("us") / 1e6).alias("avg_seconds"))


def buyer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer, over all their devices, scored 1 to 5 by last purchase, number of purchases and revenue.

    A purchase sent twice (same device, time and transaction) counts once, at
    its greatest value. A score tells how many fifths of the buyers are below.
    """
    purchases = distinct_purchases(tables.web_events(spark, root))
    identities = user_identity_stitching(spark, root).select("user_pseudo_id", "identity_id")
    buyers = checkpoint_once(purchases.join(identities, "user_pseudo_id").groupBy("identity_id").agg(
        F.max("event_timestamp").alias("last_purchase"), F.count("*").alias("purchases"),
        exact_money_sum("value").alias("revenue")))

    def score(measure: str) -> Column:
        below = [(F.col(measure) > F.lit(limit)).cast("int") for limit in quantile_limits(buyers, measure, 5)]
        return sum(below, F.lit(1))

    return buyers.withColumns({"recency": score("last_purchase"), "frequency": score("purchases"),
                               "monetary": score("revenue")})


def basket_association_rules(spark: SparkSession, root: str, least_percent: float = 0.5,
                             least_confidence: float = 0.1) -> DataFrame:
    """Products bought together: rules over purchase baskets with support, confidence and lift.

    The purchases of one transaction are one basket; a purchase without a
    transaction id is one of its own.
    """
    purchases = tables.event_items(spark, root).where("event_name = 'purchase'")
    named = F.col("transaction_id").isNotNull() & ~F.col("transaction_id").isin("", "(not set)")
    basket = F.struct(F.when(named, F.col("transaction_id")).alias("t"), F.when(~named, F.col("hitid")).alias("h"))
    baskets = (purchases.select(basket.alias("basket"), F.explode("items.item_id").alias("item")).where("item is not null")
               .groupBy("basket").agg(F.collect_set("item").alias("items")))
    baskets = checkpoint_once(baskets.select("items"))
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "antecedent array<string>, consequent string, baskets bigint, support double, "
                                         "confidence double, lift double")
    # Half a basket below the least count, so that rounding can't lift the limit over it.
    least = max(-(-n * round(least_percent * 1000) // 100_000), 1)
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=least_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("baskets"), "support", "confidence", "lift")


def product_recommendations(spark: SparkSession, root: str, before: str = "20240301", n: int = 10) -> DataFrame:
    """``n`` products for each visitor, best first, learned from the events before a shard date.

    Similar visitors are those with the same favourite, the product they
    touched most. A product scores by the visitor's own touches, by the share
    of similar visitors who touched it and, for the ``n`` most popular ones, by
    the share of all visitors. Every touch is counted once, so no pairs of a
    visitor's products are formed.
    """
    items = tables.event_items(spark, root).where((F.col("event_date") < before) & F.col("user_pseudo_id").isNotNull())
    touches = checkpoint_once(items.select("user_pseudo_id", F.explode("items.item_id").alias("item_id"))
                              .where("item_id is not null").groupBy("user_pseudo_id", "item_id").agg(F.count("*").alias("n")))
    visitors = touches.groupBy("user_pseudo_id").agg(F.max(F.struct("n", "item_id"))["item_id"].alias("favourite"))
    fans = visitors.groupBy("favourite").agg(F.count("*").alias("fans"))
    best = Window.partitionBy("favourite").orderBy(F.desc("score"), "item_id")
    # A favourite with few fans says little: four are added that like nothing else.
    liked = (touches.join(visitors, "user_pseudo_id").where("item_id != favourite").groupBy("favourite", "item_id")
             .agg(F.count("*").alias("n")).join(fans, "favourite")
             .select("favourite", "item_id", (F.col("n") / (F.col("fans") + 4)).alias("score"))
             .withColumn("place", F.row_number().over(best)))
    everyone = visitors.count()
    popular = touches.groupBy("item_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "item_id").limit(n).collect()
    if not popular:
        return spark.createDataFrame([], "user_pseudo_id string, item_id string, rank int")
    common = F.array(*[F.struct(F.lit(p.item_id).alias("item_id"), F.lit(p.n / everyone).alias("score")) for p in popular])
    # Every visitor gets the shares of the best and the popular products, and those of all others they touched.
    offered = (F.col("place") <= n) | F.col("item_id").isin([p.item_id for p in popular])
    touched = touches.select("user_pseudo_id", "item_id").join(visitors, "user_pseudo_id")
    scores = (touches.select("user_pseudo_id", "item_id", (F.col("n") / (F.col("n") + 6)).alias("score"))
              .unionByName(visitors.join(liked.where(offered), "favourite").select("user_pseudo_id", "item_id", "score"))
              .unionByName(touched.join(liked.where(~offered), ["favourite", "item_id"]).select("user_pseudo_id", "item_id", "score"))
              .unionByName(visitors.select("user_pseudo_id", F.inline(common))))
    order = Window.partitionBy("user_pseudo_id").orderBy(F.desc("score"), "item_id")
    return (scores.groupBy("user_pseudo_id", "item_id").agg(F.sum("score").alias("score"))
            .select("user_pseudo_id", "item_id", F.row_number().over(order).alias("rank")).where(F.col("rank") <= n))
