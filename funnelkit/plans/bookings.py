"""Hotel booking queries: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` holds ``reservations``, ``booking_orders``, ``orderaddresses``,
``collections`` and ``hotel_chains``. The chain table is a small dimension
and is broadcast after a row-count check; everything else joins by shuffle
on its key, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.exact import round_ratio
from funnelkit.operators import bookings as bk
from funnelkit.sources import tables

# Departure period of the sample collection report.
DEFAULT_PERIOD = ("2021-09-01 00:00:00", "2021-10-19 23:59:59")
# The guest that the funnel of one guest shows by default.
DEFAULT_GUEST = ("Ilse", "Varnholt")


def _res(spark, root):
    return tables.reservations(spark, root)


def _chains(spark, root):
    return tables.hotel_chains(spark, root)


# --------------------------------------------------------------------------- row-level views

def billable_reservations(spark: SparkSession, root: str, start: str = DEFAULT_PERIOD[0],
                          end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Billable reservation rows (all versions and repeats) departing in the period."""
    return bk.billable(_res(spark, root), start, end).select("resid", "confid", "status", "propertycode",
                                                            "departuredate")


def reservations_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every matching (reservation, order) pair on ``orderid``."""
    orders = tables.booking_orders(spark, root).select("orderid", F.col("created_at").alias("order_created_at"),
                                                       "channel")
    return _res(spark, root).join(orders, "orderid", "inner").select(
        "resid", "orderid", "status", "order_created_at", "channel")


def reservation_chain_family(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation with its property prefix, chain family (``??`` if none) and chain name."""
    return bk.attach_family(_res(spark, root).select("resid", "propertycode"), _chains(spark, root)).select(
        "resid", "propertycode", "prefix", "family", "chain_name")


def reservation_collection_matches(spark: SparkSession, root: str) -> DataFrame:
    """Reservations left-joined to their real collection records (unmatched kept once)."""
    return bk.match_collections(_res(spark, root).select("resid", "confid", "status"),
                                tables.collections(spark, root)).select(
        "resid", "confid", "status", "colid", "collection_status")


def reservation_guest_names(spark: SparkSession, root: str, guest: tuple[str, str] = DEFAULT_GUEST) -> DataFrame:
    """Reservations joined to the address rows naming one guest (any case, untrimmed)."""
    first, last = guest
    addr = (tables.order_addresses(spark, root)
            .where((F.upper("firstname") == first.upper()) & (F.upper("lastname") == last.upper()))
            .select("addrid", F.col("orderidentity").alias("_order"), "firstname", "lastname"))
    return (_res(spark, root).select("resid", "orderid")
            .join(addr, F.col("orderid") == F.col("_order"), "inner")
            .select("resid", "orderid", "addrid", "firstname", "lastname"))


# --------------------------------------------------------------------------- funnel

def _funnel_counts(w: Column) -> list[Column]:
    s = F.col("status")

    def wsum(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("bigint")

    return [
        F.sum(w).cast("bigint").alias("started"),
        wsum(bk.status_is(s, "ABANDONED")).alias("abandoned"),
        wsum(s.isNotNull() & ~bk.status_is(s, "ABANDONED")).alias("completed"),
        wsum(bk.status_is(s, *bk.BOOKED)).alias("booked"),
        wsum(bk.status_is(s, *bk.ATTEMPTED)).alias("attempted"),
        wsum(bk.status_is(s, "CONFIRMED", "PHONED")).alias("confirmed_or_phoned"),
        wsum(s.isNull()).alias("unknown_status"),
    ]


def _family_rows(spark, root, default="??"):
    return bk.attach_family(_res(spark, root), _chains(spark, root), default)


def funnel_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reservation rows per family in each funnel status set (zeros written as 0)."""
    return _family_rows(spark, root).groupBy("family").agg(*_funnel_counts(F.lit(1)))


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Whole-number funnel percentages per family, exact, halves away from zero."""
    c = funnel_status_counts(spark, root)
    return c.select("family",
                    round_ratio("abandoned", "started", 100).alias("abandoned_rt"),
                    round_ratio("completed", "started", 100).alias("completed_rt"),
                    round_ratio("booked", "attempted", 100).alias("res_rt"),
                    round_ratio("confirmed_or_phoned", "booked", 100).alias("conf_rt"))


def room_nights(spark: SparkSession, root: str) -> DataFrame:
    """Stayed nights per family and nights per confirmed booking (one decimal)."""
    r = _family_rows(spark, root)
    stayed = bk.status_is("status", *bk.STAYED)
    return (r.groupBy("family")
            .agg(F.coalesce(F.sum(F.when(stayed, bk.nights())), F.lit(0)).cast("bigint").alias("confnights"),
                 F.count_if(bk.status_is("status", "CONFIRMED")).alias("confirmed"))
            .withColumn("nights_per", round_ratio("confnights", "confirmed", 1, 1)))


def multi_room_counts(spark: SparkSession, root: str) -> DataFrame:
    """Multi-room bookings per family and the extra rooms (commas) they carry."""
    r = _family_rows(spark, root)
    multi = bk.status_is("status", "MULTI-ROOM")
    return r.groupBy("family").agg(
        F.count_if(multi).alias("multi_room"),
        F.coalesce(F.sum(F.when(multi, bk.comma_count())), F.lit(0)).cast("bigint").alias("mrcount"))


def promo_phone_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings per family and those carrying a phone-agent promo code."""
    r = _family_rows(spark, root)
    confirmed = bk.status_is("status", "CONFIRMED")
    return r.groupBy("family").agg(F.count_if(confirmed & bk.phone_promo()).alias("phoned"),
                                   F.count_if(confirmed).alias("confirmed"))


def family_monthly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts and stayed nights per family and arrival month."""
    r = _family_rows(spark, root)
    stayed = bk.status_is("status", *bk.STAYED)
    counts = [c for c in _funnel_counts(F.lit(1))]
    return (r.groupBy("family", F.to_date(F.date_trunc("month", F.col("arrivaldate"))).alias("arrival_month"))
            .agg(*counts[:6],
                 F.coalesce(F.sum(F.when(stayed, bk.nights())), F.lit(0)).cast("bigint").alias("confnights")))


def stay_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stayed bookings per family and number of nights."""
    r = _family_rows(spark, root).where(bk.status_is("status", *bk.STAYED))
    return (r.withColumn("nights", bk.nights()).where(F.col("nights").isNotNull())
            .groupBy("family", "nights").agg(F.count(F.lit(1)).alias("bookings")))


def _booking_funnel(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    w = F.col("w")
    s = F.col("status")

    def wsum(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("bigint")

    def st(*names):
        return bk.status_is(s, *names)

    agg = rows.groupBy(F.col("family").alias("parent"), *extra_keys).agg(
        F.sum(w).cast("bigint").alias("started"),
        wsum(st("ABANDONED")).alias("abandoned"),
        wsum(s.isNotNull() & ~st("ABANDONED")).alias("compl"),
        wsum(st(*bk.ATTEMPTED)).alias("_attempted"),
        wsum(st("SENT")).alias("sent"),
        wsum(st("PENDING")).alias("pending"),
        wsum(st("MULTI-ROOM")).alias("multi_room"),
        F.sum(F.when(st("MULTI-ROOM"), w * bk.comma_count()).otherwise(F.lit(0))).cast("bigint").alias("mrcount"),
        wsum(st("FAILED")).alias("failed"),
        wsum(st("RESCUED")).alias("rescued"),
        wsum(st("CONFIRMED")).alias("confirmed"),
        wsum(st("CONFIRMED") & bk.phone_promo()).alias("phoned"),
        wsum(st("CONFIRMED", "PHONED")).alias("_conf_or_phoned"),
        wsum(st("TEST")).alias("test"),
        wsum(st("CANCELED")).alias("canceled"),
        wsum(st(*bk.BOOKED)).alias("orig_res"),
        wsum(st("NO SHOW")).alias("no_show"),
        wsum(st("NOT HONORED")).alias("not_honored"),
        F.coalesce(F.sum(F.when(st(*bk.STAYED), w * bk.nights())), F.lit(0)).cast("bigint").alias("confnights"))
    return agg.select(
        "parent", *extra_keys, "started", "abandoned", "compl",
        round_ratio("abandoned", "started", 100).alias("abandoned_rt"),
        round_ratio("compl", "started", 100).alias("completed_rt"),
        round_ratio("orig_res", "_attempted", 100).alias("res_rt"),
        "sent", "pending", "multi_room", "mrcount", "failed", "rescued", "confirmed", "phoned",
        round_ratio("_conf_or_phoned", "orig_res", 100).alias("conf_rt"),
        "test", "canceled", "orig_res", "no_show", "not_honored", "confnights",
        round_ratio("confnights", "confirmed", 1, 1).alias("nights_per")).orderBy(F.desc("orig_res"))


def booking_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Booking funnel per chain family over reservations x orders x addresses."""
    rows = bk.funnel_rows(_res(spark, root), tables.booking_orders(spark, root),
                          tables.order_addresses(spark, root))
    return _booking_funnel(bk.attach_family(rows, _chains(spark, root)))


def guest_booking_funnel_report(spark: SparkSession, root: str,
                                guest: tuple[str, str] = DEFAULT_GUEST) -> DataFrame:
    """The booking funnel restricted to reservations whose order names one guest."""
    rows = bk.funnel_rows(_res(spark, root), tables.booking_orders(spark, root),
                          tables.order_addresses(spark, root), guest=guest)
    return _booking_funnel(bk.attach_family(rows, _chains(spark, root)))


def order_channel(channel="channel") -> Column:
    """Order channel trimmed and lower-cased; a missing channel is '(none)'."""
    return F.coalesce(F.lower(F.trim(F.col(channel))), F.lit("(none)"))


def order_channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The booking funnel per chain family and order channel.

    As in the family funnel, a reservation counts once for every matching
    order row and address row; here the order rows are counted per
    ``(orderid, channel)``, so an order recorded twice with two channels
    contributes to both.
    """
    orders = (tables.booking_orders(spark, root).groupBy("orderid", order_channel().alias("order_channel"))
              .agg(F.count(F.lit(1)).alias("n_orders")))
    rows = _res(spark, root).join(orders, "orderid", "inner")
    addr = bk.address_multiplicity(tables.order_addresses(spark, root))
    rows = (rows.join(addr, F.col("orderid") == F.col("_addr_order"), "left").drop("_addr_order")
            .withColumn("w", F.col("n_orders") * F.coalesce(F.col("n_addresses"), F.lit(1))))
    return _booking_funnel(bk.attach_family(rows, _chains(spark, root)), ("order_channel",))


# --------------------------------------------------------------------------- collections

def _matched_billable(spark, root, start, end) -> DataFrame:
    res = bk.billable(_res(spark, root), start, end).select("resid", "confid", "status", "propertycode")
    return bk.match_collections(res, tables.collections(spark, root)).withColumn(
        "code", F.upper("collection_status"))


def collection_counts(joined: DataFrame, chains: DataFrame, *by: str) -> DataFrame:
    """Collection buckets per family, and the columns ``by``, from billable reservations matched to collections."""
    fam = bk.attach_family(joined, chains, default="NA", family_col="family_name")
    return fam.groupBy("family_name", *by).agg(*bk.collection_measures(F.col("code"), F.col("matched"), F.col("status")))


def with_collection_rates(counts: DataFrame) -> DataFrame:
    """The collections report from its counts."""
    return counts.select("family_name", "orig_res", "pmlr", "c", "ns", "nc", "uc", "cs", "dp", "nf", "nr", "z",
                         "code_6", "other", "non_pending", "pending",
                         round_ratio("_unmatched", "orig_res", 100).alias("pct_pending"),
                         round_ratio("pmlr", "orig_res", 100).alias("pct_paid"))


def collections_report(spark: SparkSession, root: str, start: str = DEFAULT_PERIOD[0],
                       end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Payment collection status per chain family for billable reservations departing in the period."""
    return with_collection_rates(collection_counts(_matched_billable(spark, root, start, end), _chains(spark, root)))


def collection_buckets(spark: SparkSession, root: str, start: str = DEFAULT_PERIOD[0],
                       end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Joined rows per family and bucket: matched code, or ``UNMATCHED:`` plus the status."""
    j = bk.attach_family(_matched_billable(spark, root, start, end), _chains(spark, root), default="NA")
    bucket = F.when(F.col("matched"), F.col("code")).otherwise(
        F.concat(F.lit("UNMATCHED:"), F.upper("status")))
    return j.groupBy("family", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def property_collection_status(spark: SparkSession, root: str, start: str = DEFAULT_PERIOD[0],
                               end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Collection progress per property for billable reservations departing in the period."""
    j = _matched_billable(spark, root, start, end)
    paid = F.col("matched") & F.coalesce(F.col("code").isin(*bk.PAID_CODES), F.lit(False))
    return (j.groupBy("propertycode")
            .agg(F.count(F.lit(1)).alias("orig_res"), F.count_if(paid).alias("paid"),
                 F.count_if("matched").alias("matched"), F.count_if(~F.col("matched")).alias("unmatched"))
            .withColumn("pct_paid", round_ratio("paid", "orig_res", 100)))


# --------------------------------------------------------------------------- guests and quality

def repeat_guests(spark: SparkSession, root: str) -> DataFrame:
    """Guests (by trimmed lower-case e-mail) with two or more orders, and their reservations."""
    addr = tables.order_addresses(spark, root)
    key = F.lower(F.trim(F.col("email")))
    pairs = (addr.where(F.col("email").isNotNull() & (key != ""))
             .select(key.alias("guest_email"), F.col("orderidentity").alias("orderid")).distinct())
    per_guest = pairs.groupBy("guest_email").agg(F.count(F.lit(1)).alias("orders"),
                                                 F.min("orderid").alias("first_order_id"))
    repeat = per_guest.where(F.col("orders") >= 2)
    res = _res(spark, root).select("orderid", "resid")
    reservations = (pairs.join(repeat.select("guest_email"), "guest_email", "left_semi")
                    .join(res, "orderid", "inner")
                    .groupBy("guest_email").agg(F.count_distinct("resid").alias("reservations")))
    return (repeat.join(reservations, "guest_email", "left")
            .select("guest_email", "orders", F.coalesce("reservations", F.lit(0)).alias("reservations"),
                    "first_order_id"))


def booking_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of booking rows that reports silently drop or miscount, one row per check."""
    res = _res(spark, root)
    orders = tables.booking_orders(spark, root)
    addr = tables.order_addresses(spark, root)
    cols = tables.collections(spark, root)
    chains = _chains(spark, root).select(F.col("code").alias("_code"))
    order_n = bk.order_multiplicity(orders)
    addr_ids = addr.select(F.col("orderidentity").alias("_a")).distinct()
    flagged = (res.join(chains, bk.property_prefix() == F.col("_code"), "left")
               .join(order_n, "orderid", "left")
               .join(addr_ids, F.col("orderid") == F.col("_a"), "left"))
    res_checks = flagged.agg(
        F.count_if(~F.coalesce(F.col("status").isin(*bk.CANONICAL_STATUSES), F.lit(False))).alias("status_not_canonical"),
        F.count_if(F.col("confid") == "").alias("empty_confid"),
        F.count_if(F.col("prop_id") == "").alias("empty_prop_id"),
        F.count_if(F.col("compid") == 0).alias("zero_compid"),
        F.count_if(F.col("_code").isNull()).alias("unknown_chain"),
        F.count_if(F.col("n_orders").isNull()).alias("order_missing"),
        F.count_if(F.col("_a").isNull()).alias("address_missing"),
        F.count_if(bk.nights() < 0).alias("negative_stay"))
    repeated = order_n.agg(F.count_if(F.col("n_orders") >= 2).alias("order_repeated"))
    res_confids = res.select(F.col("confid").alias("_rc")).where(F.col("_rc").isNotNull()).distinct()
    orphan = (cols.join(res_confids, F.col("confid") == F.col("_rc"), "left_anti")
              .agg(F.count(F.lit(1)).alias("collection_orphan")))
    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("rows"))
                                   for n in names]))
        return df.select(rows.alias("c")).select("c.check_name", "c.rows")

    return (stack(res_checks, ["status_not_canonical", "empty_confid", "empty_prop_id", "zero_compid",
                               "unknown_chain", "order_missing", "address_missing", "negative_stay"])
            .unionByName(stack(repeated, ["order_repeated"]))
            .unionByName(stack(orphan, ["collection_orphan"])))


# --------------------------------------------------------------------------- lead time

# Lead-time bands in days between the booking's creation date and its arrival date.
LEAD_TIME_BANDS = (("same day", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def lead_time_band(lead_days: Column) -> Column:
    """Band name for a lead time in days; negative leads are 'negative', a missing one 'unknown'."""
    band = F.when(lead_days.isNull(), F.lit("unknown")).when(lead_days < 0, F.lit("negative"))
    for name, low, high in LEAD_TIME_BANDS:
        cond = lead_days >= low if high is None else lead_days.between(low, high)
        band = band.when(cond, F.lit(name))
    return band


def booking_lead_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Made bookings per chain family and lead-time band, with cancellation and no-show shares.

    Each reservation counts once, in its current version (latest
    ``updated_at``); made bookings are the funnel's booked statuses.
    Shares are of the bookings in the band.
    """
    current = bk.latest_versions(_res(spark, root)).where(bk.status_is("status", *bk.BOOKED))
    rows = bk.attach_family(current, _chains(spark, root))
    lead = F.datediff(F.to_date("arrivaldate"), F.to_date("created_at"))
    canceled = bk.status_is("status", "CANCELED")
    no_show = bk.status_is("status", "NO SHOW", "NOT HONORED")
    out = (rows.groupBy("family", lead_time_band(lead).alias("lead_band"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(canceled).alias("canceled"),
                F.count_if(no_show).alias("no_shows"),
                F.avg(lead).alias("avg_lead_days")))
    return out.select("family", "lead_band", "bookings", "canceled", "no_shows",
                      (F.col("canceled") / F.col("bookings")).alias("cancel_share"),
                      (F.col("no_shows") / F.col("bookings")).alias("no_show_share"), "avg_lead_days")
