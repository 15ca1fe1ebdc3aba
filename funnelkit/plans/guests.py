"""Recognise guests across bookings although names are misspelt and e-mail addresses vary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once
from funnelkit.operators.graph import connected_components
from funnelkit.sources import tables

#: Addresses under one key that are paired directly; more are parted by their names first.
MOST_PAIRED = 32


def with_one_left_out(text: Column) -> Column:
    """Hashes of a text and of all it becomes without one character; texts an edit apart have one in common."""
    shorter = F.transform(F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))),
                          lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def similar_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct ``id, email, name`` whose e-mails and names each differ by one edit at most."""
    keyed = checkpoint_once(nodes.select("*", F.explode(with_one_left_out(F.col("email"))).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    parts = F.when(F.col("n") > MOST_PAIRED, with_one_left_out(F.col("name"))).otherwise(F.array(F.lit(0).cast("long")))
    shared = checkpoint_once(shared.select("key", F.explode(parts).alias("part"), "id", "email", "name"))
    other = shared.select("key", "part", *[F.col(c).alias(f"_{c}") for c in ("id", "email", "name")])
    one_edit = lambda c: F.levenshtein(F.col(c), F.col(f"_{c}"), 1) >= 0
    return shared.join(other, ["key", "part"]).where("id < _id").where(one_edit("email") & one_edit("name")) \
        .select(F.col("id").alias("a"), F.col("_id").alias("b")).distinct()


def guest_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group order addresses by guest: those whose e-mails and names are alike, directly or through others.

    Equal addresses are compared once. Rows without an e-mail are guests of their own.
    """
    clean = lambda c: F.trim(F.lower(F.coalesce(c, F.lit(""))))
    rows = tables.order_addresses(spark, root).select(
        "addrid", "orderidentity", clean("email").alias("email"), F.concat_ws(" ", clean("firstname"), clean("lastname")).alias("name"))
    nodes = checkpoint_once(rows.where("email != ''").groupBy("email", "name").agg(F.min("addrid").alias("id")))
    joined = connected_components(similar_pairs(nodes)).select(F.col("vertex").alias("id"), "component")
    guests = nodes.join(joined, "id", "left").select("email", "name", F.coalesce("component", "id").alias("guest_id"))
    rows = checkpoint_once(rows.join(guests, ["email", "name"], "left").select("addrid", "orderidentity", F.coalesce("guest_id", "addrid").alias("guest_id")))
    sizes = rows.groupBy("guest_id").agg(F.count("*").alias("guest_addresses"), F.count_distinct("orderidentity").alias("guest_orders"))
    return rows.join(sizes, "guest_id").select("addrid", "guest_id", "guest_addresses", "guest_orders")
