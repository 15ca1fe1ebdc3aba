"""Booking-table operators: chain family lookup, status sets, guest and collection matching.

Status, code and name tests ignore case but not spaces (``upper`` on both
sides, no trimming), so ``'confirmed'`` is CONFIRMED while ``'CONFIRMED '``
is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses that count as a made booking in the funnel.
BOOKED = ("CONFIRMED", "NO SHOW", "NOT HONORED", "PHONED", "CANCELED", "TEST")
# Booking attempts: made bookings plus those still in flight or failed.
ATTEMPTED = BOOKED + ("SENT", "PENDING", "FAILED")
# Statuses whose nights count as stayed.
STAYED = ("CONFIRMED", "SUCCEEDED", "PHONED")
# Reservations the collection report bills.
BILLABLE = ("CONFIRMED", "NO SHOW", "NOT HONORED", "PHONED", "CANCELED")
# The thirteen statuses the booking engine writes.
CANONICAL_STATUSES = ("CONFIRMED", "ABANDONED", "SUCCEEDED", "CANCELED", "SENT", "PENDING", "NO SHOW", "PHONED",
                      "FAILED", "MULTI-ROOM", "NOT HONORED", "RESCUED", "TEST")
# Promo-code prefixes that phone agents type (after at most one leading space).
PHONE_PROMO_PREFIXES = ("GC", "MR", "HH", "PW", "CM", "MG", "MW", "CB", "CE", "TH", "SL")
# Collection codes that mean the stay was paid.
PAID_CODES = ("P", "PM", "PL", "PR")
# Collection codes with a bucket of their own in the collection report.
NAMED_CODES = PAID_CODES + ("C", "NS", "NC", "UC", "CS", "DP", "NF", "NR", "Z", "6")
# Collection status that is not a collection.
NOT_A_COLLECTION = "NT0"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def status_is(status, *names: str) -> Column:
    """Case-insensitive, untrimmed status membership; NULL status is never a member."""
    return F.coalesce(F.upper(_c(status)).isin(*names), F.lit(False))


def property_prefix(propertycode="propertycode") -> Column:
    """First two characters of the property code (fewer if shorter, NULL if NULL)."""
    return F.substring(_c(propertycode), 1, 2)


def attach_family(reservations: DataFrame, chains: DataFrame, default: str = "??",
                  family_col: str = "family") -> DataFrame:
    """Add ``prefix``, ``family`` and ``chain_name`` from the chain whose code equals the prefix.

    No match, or a chain without a parent, gives ``default``. Codes match
    exactly, so a lower-case prefix matches nothing.
    """
    dim = chains.select(F.col("code").alias("_code"), F.col("parent").alias("_parent"),
                        F.col("chain_name").alias("_chain_name"))
    joined = (reservations.withColumn("prefix", property_prefix())
              .join(dim, F.col("prefix") == F.col("_code"), "left"))
    return (joined.withColumn(family_col, F.coalesce(F.col("_parent"), F.lit(default)))
            .withColumnRenamed("_chain_name", "chain_name").drop("_code", "_parent"))


def nights(arrival="arrivaldate", departure="departuredate") -> Column:
    """Calendar days from the arrival date to the departure date (time of day ignored)."""
    return F.datediff(F.to_date(_c(departure)), F.to_date(_c(arrival)))


def comma_count(text="confid") -> Column:
    """Number of ``,`` characters; 0 for NULL."""
    t = _c(text)
    return F.coalesce(F.length(t) - F.length(F.replace(t, F.lit(","), F.lit(""))), F.lit(0))


def phone_promo(promocode="promocode", prefixes=PHONE_PROMO_PREFIXES) -> Column:
    """Promo code that starts, after at most one space, with a phone-agent prefix (any case)."""
    pattern = "(?i)^ ?(" + "|".join(prefixes) + ")"
    return F.coalesce(_c(promocode).rlike(pattern), F.lit(False))


def order_multiplicity(orders: DataFrame) -> DataFrame:
    """Rows per order id: joining these counts multiplies like joining the order rows."""
    return orders.groupBy("orderid").agg(F.count(F.lit(1)).alias("n_orders"))


def address_multiplicity(addresses: DataFrame, guest: tuple[str, str] | None = None) -> DataFrame:
    """Address rows per order id, or only those naming ``(first, last)`` (any case, untrimmed)."""
    a = addresses
    if guest is not None:
        first, last = guest
        a = a.where((F.upper("firstname") == F.lit(first.upper())) & (F.upper("lastname") == F.lit(last.upper())))
    return a.groupBy(F.col("orderidentity").alias("_addr_order")).agg(F.count(F.lit(1)).alias("n_addresses"))


def funnel_rows(reservations: DataFrame, orders: DataFrame, addresses: DataFrame,
                guest: tuple[str, str] | None = None) -> DataFrame:
    """Reservations with the weight ``w`` = rows they become after the order and address joins.

    Inner join to orders, left join to addresses (inner when a guest is
    given). Joining pre-counted multiplicities instead of the rows keeps the
    join output at one row per reservation however often an order repeats.
    """
    rows = reservations.join(order_multiplicity(orders), "orderid", "inner")
    addr = address_multiplicity(addresses, guest)
    how = "inner" if guest is not None else "left"
    rows = rows.join(addr, F.col("orderid") == F.col("_addr_order"), how).drop("_addr_order")
    return rows.withColumn("w", F.col("n_orders") * F.coalesce(F.col("n_addresses"), F.lit(1)))


def billable(reservations: DataFrame, start: str, end: str) -> DataFrame:
    """Billable reservations departing in ``[start, end]`` with a property id and a company."""
    return reservations.where(
        status_is("status", *BILLABLE)
        & F.col("prop_id").isNotNull() & (F.col("prop_id") != "")
        & F.col("compid").isNotNull() & (F.col("compid") != 0)
        & F.col("departuredate").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def match_collections(reservations: DataFrame, collections: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left join on equal, non-empty ``confid`` to collections that are real (status not NULL or NT0).

    The reservation-side test lives in the join key (an empty ``confid``
    becomes a NULL key, which matches nothing), so failing reservations stay
    unmatched instead of being dropped. Adds ``colid`` and ``collection_status``.
    """
    real = collections.where(
        (F.col("confid") != "") & F.col("status").isNotNull() & (F.upper("status") != NOT_A_COLLECTION))
    right = real.select(F.col("confid").alias("_c_confid"), "colid",
                        F.col("status").alias("collection_status"), *keep)
    key = F.when(F.col("confid") != "", F.col("confid"))
    return (reservations.withColumn("_r_confid", key)
            .join(right, F.col("_r_confid") == F.col("_c_confid"), "left")
            .withColumn("matched", F.col("_c_confid").isNotNull())
            .drop("_r_confid", "_c_confid"))


def collection_measures(code: Column, matched: Column, status: Column) -> list[Column]:
    """The collection report's bucket counts over joined rows (see the report for names)."""
    unmatched = ~matched

    def code_is(*codes):
        return matched & F.coalesce(code.isin(*codes), F.lit(False))

    def un(name):
        return unmatched & status_is(status, name)

    return [
        F.count(F.lit(1)).alias("orig_res"),
        F.count_if(code_is(*PAID_CODES)).alias("pmlr"),
        F.count_if(code_is("C") | un("CANCELED")).alias("c"),
        F.count_if(code_is("NS") | un("NO SHOW")).alias("ns"),
        F.count_if(code_is("NC")).alias("nc"),
        F.count_if(code_is("UC") | un("NOT HONORED")).alias("uc"),
        F.count_if(code_is("CS")).alias("cs"),
        F.count_if(code_is("DP")).alias("dp"),
        F.count_if(code_is("NF")).alias("nf"),
        F.count_if(code_is("NR")).alias("nr"),
        F.count_if(code_is("Z")).alias("z"),
        F.count_if(code_is("6")).alias("code_6"),
        F.count_if(matched & ~F.coalesce(code.isin(*NAMED_CODES), F.lit(False))).alias("other"),
        F.count_if(matched).alias("non_pending"),
        F.count_if(unmatched & status_is(status, "CONFIRMED", "NOT HONORED", "PHONED")).alias("pending"),
        F.count_if(unmatched).alias("_unmatched"),
    ]


def latest_versions(rows: DataFrame, key: str = "resid", version: str = "updated_at",
                    tie_break: str = "status") -> DataFrame:
    """One row per ``key``: greatest ``version``, then greatest ``tie_break`` (NULL lowest).

    A partial ``max`` over a struct led by the version fields: exact repeats
    collapse, and one hot key never needs its rows in one place.
    """
    others = [c for c in rows.columns if c not in (key, version, tie_break)]
    packed = F.struct(F.col(version).alias("_v"), F.col(tie_break).alias("_t"), *[F.col(c) for c in others])
    best = rows.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) if c not in (version, tie_break) else
                              F.col("_best")["_v" if c == version else "_t"].alias(c)
                              for c in rows.columns if c != key]).select(*rows.columns)
