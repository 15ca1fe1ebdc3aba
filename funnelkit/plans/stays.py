"""Hotel reports on the current state of each booking: money in US dollars, occupied nights, booking pace.

A reservation is written again whenever it changes. These reports take the
latest version of each (:func:`funnelkit.operators.bookings.latest_versions`),
or the version in force at an earlier moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators import bookings as bk
from funnelkit.operators.currency import with_usd
from funnelkit.sources import tables

# Days before arrival at which the pace report looks at the books.
PACE_DAYS = (90, 60, 30, 14, 7, 0)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return bk.latest_versions(tables.reservations(spark, root))


def _day(column: str) -> Column:
    return F.to_date(column)


def _booking_usd(bookings: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Add ``usd``: the booked amount in dollars of the day the booking was made."""
    return with_usd(bookings, tables.fx_rates(spark, root), F.col("rate_amount"), F.col("currency"), _day("created_at"))


def chain_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Booked and collected dollars per chain family and departure month.

    A payment belongs to the booking with its confirmation number, the
    smallest ``resid`` if there are several, and is in that booking's currency.
    ``unconverted`` counts the amounts that have no value or no rate.
    """
    bookings = bk.attach_family(_current(spark, root).where(bk.status_is("status", *bk.BILLABLE)),
                                tables.hotel_chains(spark, root), default="NA")
    bookings = bookings.withColumn("departure_month", F.trunc(_day("departuredate"), "month"))
    group = ["family", "departure_month"]
    payers = (bookings.where("confid != ''").groupBy("confid")
              .agg(F.min(F.struct("resid", "currency", *group)).alias("payer")).select("confid", "payer.*"))
    payments = (tables.collections(spark, root).where(bk.status_is("status", *bk.PAID_CODES)).join(payers, "confid")
                .select(*group, F.lit(0).alias("booking"), "amount", "currency", _day("collected_at").alias("day")))
    booked = bookings.select(*group, F.lit(1).alias("booking"), F.col("rate_amount").alias("amount"), "currency",
                             _day("created_at").alias("day"))
    money = with_usd(booked.unionByName(payments), tables.fx_rates(spark, root), F.col("amount"), F.col("currency"),
                     F.col("day"))

    def total(booking: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("booking") == booking, F.col("usd"))), F.lit(0.0))

    return money.groupBy(*group).agg(F.sum("booking").alias("bookings"), total(1).alias("booked_usd"),
                                     total(0).alias("collected_usd"), F.count_if(F.col("usd").isNull()).alias("unconverted"))


def unpaid_booking_aging(spark: SparkSession, root: str, as_of: str = "2022-03-31") -> DataFrame:
    """Departed bookings without a collection record by ``as_of``, per chain family and days since departure."""
    today = F.lit(as_of).cast("date")
    due = _current(spark, root).where(
        (_day("departuredate") <= today) & bk.status_is("status", "CONFIRMED", "NOT HONORED", "PHONED")
        & (F.col("prop_id") != "") & (F.col("compid") != 0))
    collected = tables.collections(spark, root).where(
        (F.col("confid") != "") & (F.upper("status") != bk.NOT_A_COLLECTION)
        & (F.col("collected_at").isNull() | (_day("collected_at") <= today)))
    unpaid = due.join(collected.select("confid"), "confid", "left_anti")
    age = F.datediff(today, _day("departuredate"))
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("91+")
    return (_booking_usd(bk.attach_family(unpaid, tables.hotel_chains(spark, root), default="NA"), spark, root)
            .groupBy("family", band.alias("age_band"))
            .agg(F.count("*").alias("bookings"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("open_usd")))


def _stays(versions: DataFrame) -> DataFrame:
    """Versions that occupy a room for at least one night."""
    return versions.where(bk.status_is("status", *bk.STAYED) & (bk.nights() > 0))


def _nights(first: str | None = None, last: str | None = None) -> Column:
    """One row per occupied night, from arrival to the day before departure, within ``[first, last]``."""
    start, end = _day("arrivaldate"), F.date_sub(_day("departuredate"), 1)
    if first:
        start = F.greatest(start, F.lit(first).cast("date"))
    if last:
        end = F.least(end, F.lit(last).cast("date"))
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def _occupied_nights(spark: SparkSession, root: str) -> DataFrame:
    """One row per booking and night: ``propertycode``, ``arrival``, ``night`` and ``usd``, an equal share of the booking."""
    stays = _booking_usd(_stays(_current(spark, root)), spark, root)
    return stays.select("propertycode", _day("arrivaldate").alias("arrival"), (F.col("usd") / bk.nights()).alias("usd"),
                        _nights().alias("night"))


def stay_night_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Occupied rooms, arrivals, room revenue and average daily rate per property and night.

    A booking earns the same on each of its nights. Bookings that can't be
    converted to dollars count as rooms only.
    """
    return _occupied_nights(spark, root).groupBy("propertycode", "night").agg(
        F.count("*").alias("rooms"), F.count_if(F.col("night") == F.col("arrival")).alias("arrivals"),
        F.sum("usd").alias("revenue_usd"), F.avg("usd").alias("adr_usd"))


def property_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each property's rooms and daily rate per month, against the other properties of its chain family."""
    chains = tables.hotel_chains(spark, root)
    months = _occupied_nights(spark, root).groupBy("propertycode", F.trunc("night", "month").alias("month")).agg(
        F.count("*").alias("rooms"), F.sum("usd").alias("revenue_usd"), F.count("usd").alias("converted"))
    months = bk.attach_family(months, chains).where("family != '??'")
    peers = Window.partitionBy("family", "month")  # one row a property
    others = F.sum("converted").over(peers) - F.col("converted")
    money = F.sum("revenue_usd").over(peers) - F.coalesce("revenue_usd", F.lit(0.0))
    rates = months.select(
        "propertycode", "month", "family", "rooms", (F.col("rooms") / F.sum("rooms").over(peers)).alias("room_share"), "revenue_usd",
        F.when(F.col("converted") > 0, F.col("revenue_usd") / F.col("converted")).alias("adr_usd"),
        F.when(others > 0, money / others).alias("peer_adr_usd"))
    return rates.withColumn("adr_index", F.when(F.col("peer_adr_usd") != 0, F.col("adr_usd") / F.col("peer_adr_usd")))


def booking_pace_report(spark: SparkSession, root: str) -> DataFrame:
    """Bookings on the books 90 to 0 days before arrival, as they stood then, per chain family and arrival month."""
    arrivals = (bk.attach_family(_current(spark, root).where("arrivaldate is not null"), tables.hotel_chains(spark, root))
                .select("resid", "family", _day("arrivaldate").alias("arrival")))
    versions = tables.reservations(spark, root).select("resid", "updated_at", "status")

    def status_before(days: int) -> Column:
        seen = F.col("updated_at") < F.date_sub("arrival", days).cast("timestamp_ntz")
        return F.max(F.when(seen, F.struct("updated_at", "status")))["status"]

    then = (versions.join(arrivals, "resid").groupBy("resid", "family", "arrival")
            .agg(*[status_before(d).alias(f"status_{d}") for d in PACE_DAYS]))
    counts = (then.groupBy("family", F.trunc("arrival", "month").alias("arrival_month"))
              .agg(*[F.count_if(bk.status_is(f"status_{d}", *bk.STAYED)).alias(f"n_{d}") for d in PACE_DAYS]))
    return counts.select("family", "arrival_month", F.inline(F.array(*[
        F.struct(F.lit(d).alias("days_before"), F.col(f"n_{d}").alias("bookings")) for d in PACE_DAYS])))


def occupancy_forecast(spark: SparkSession, root: str, start: str = "2022-06-01", nights: int = 28,
                       learn_nights: int = 56) -> DataFrame:
    """Occupied rooms per chain family for the ``nights`` from ``start``, forecast on that day, with the actual rooms.

    The forecast is the rooms on the books plus the usual pick-up: how many
    more rooms a night of the last ``learn_nights`` sold in the end than were
    on the books as many days ahead. Versions written from ``start`` on take
    no part in it.
    """
    first = dt.date.fromisoformat(start)
    last = str(first + dt.timedelta(days=nights - 1))
    learn = (str(first - dt.timedelta(days=learn_nights)), str(first - dt.timedelta(days=1)))
    chains = tables.hotel_chains(spark, root)
    everything = tables.reservations(spark, root)
    known = everything.where(F.col("updated_at") < F.lit(start).cast("timestamp_ntz"))

    def rooms(versions: DataFrame, period: tuple[str, str], name: str) -> DataFrame:
        stays = bk.attach_family(_stays(bk.latest_versions(versions)), chains)
        return (stays.select("family", _nights(*period).alias("night")).groupBy("family", "night")
                .agg(F.count("*").alias(name)))

    # A version is on the books from the day after it was written to the day it was replaced.
    # Of versions written at the same moment only the last one has such days.
    in_order = Window.partitionBy("resid").orderBy("updated_at", "status", *known.columns)
    written = known.withColumn("replaced_at", F.lead("updated_at").over(in_order))
    spans = bk.attach_family(_stays(written), chains).select("family", _day("updated_at").alias("from"),
                                                              _day("replaced_at").alias("to"), _nights(*learn).alias("night"))
    least_ahead = F.greatest(F.datediff("night", "to"), F.lit(0))
    most_ahead = F.least(F.datediff("night", "from") - 1, F.lit(nights - 1))
    # Counted per span of days ahead before the spans are spread: what is spread doesn't grow with the bookings.
    on_books = (spans.groupBy("family", least_ahead.alias("least"), most_ahead.alias("most")).agg(F.count("*").alias("n"))
                .where("least <= most").select("family", "n", F.explode(F.sequence("least", "most")).alias("ahead"))
                .groupBy("family", "ahead").agg(F.sum("n").alias("booked")))
    sold = rooms(known, learn, "rooms").groupBy("family").agg(F.sum("rooms").alias("sold"))

    families = bk.attach_family(everything.select("propertycode"), chains).select("family").distinct()
    grid = families.select("family", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(last).cast("date"))).alias("night"))
    grid = grid.withColumn("ahead", F.datediff("night", F.lit(start).cast("date")))
    joined = (grid.join(rooms(known, (start, last), "held"), ["family", "night"], "left")
              .join(rooms(everything, (start, last), "actual"), ["family", "night"], "left")
              .join(on_books, ["family", "ahead"], "left").join(sold, "family", "left").na.fill(0))
    pick_up = (F.col("sold") - F.col("booked")) / F.lit(float(learn_nights))
    return joined.select("family", "night", F.greatest(F.col("held") + pick_up, F.lit(0.0)).alias("forecast"), "actual")
