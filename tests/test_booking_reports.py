"""Hotel reports on a few made-up bookings with answers worked out by hand, and derived reports on the odd tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from funnelkit import schemas
from funnelkit.plans import bookings, stays
from funnelkit.sources import tables

ARRIVAL = dt.datetime(2021, 9, 10, 15)


def booking(resid, order, status, code="AB1", nights=2, confid=None, promo=None, prop="p", company=1):
    leave = (ARRIVAL + dt.timedelta(days=nights)).replace(hour=11)
    return (resid, order, confid or f"C{resid}", status, code, prop, company, promo, ARRIVAL, leave, 80.0, "USD", ARRIVAL, ARRIVAL)


@pytest.fixture(scope="module")
def hotel(spark, tmp_path_factory):
    """Every name and amount is made up for the test."""
    root = str(tmp_path_factory.mktemp("hotel"))
    rows = {
        "reservations": [
            booking(1, 10, "CONFIRMED", promo=" gc7"), booking(2, 10, "Confirmed", nights=3), booking(3, 10, "ABANDONED"), booking(4, 10, "CONFIRMED "),
            booking(5, 10, "MULTI-ROOM", confid="X,Y,Z"), booking(6, 20, "CANCELED"), booking(7, 20, None), booking(8, 20, "PHONED", nights=-1),
            booking(9, 30, "CONFIRMED"), booking(10, 10, "NO SHOW", code="ab1"), booking(11, 10, "SENT", code="CD9"), booking(12, 10, "PHONED", company=0)],
        "booking_orders": [(10, ARRIVAL, "web", 80.0, "USD"), (20, ARRIVAL, "web", 80.0, "USD"), (20, ARRIVAL, "call_center", 80.0, "USD")],
        "orderaddresses": [(1, 10, "guest", "Ann", "Lee", "a@x.example", "US"), (2, 10, "billing", "Bo", "Ng", "b@x.example", "US")],
        "collections": [(1, "C1", "pm", 80.0, ARRIVAL), (2, "C1", "NT0", 80.0, ARRIVAL), (3, "C2", "XX", 80.0, ARRIVAL), (4, "C2", "P", 80.0, ARRIVAL),
                        (5, "C6", None, 80.0, ARRIVAL), (6, "lost", "P", 80.0, ARRIVAL)],
        "hotel_chains": [("AB", "North", "Inns"), ("CD", None, "Lone")]}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_booking_funnel(spark, hotel):
    """Order 10 has two addresses, so its bookings count twice; order 20 is there twice; order 30 is missing."""
    rows = {r.parent: r.asDict() for r in bookings.booking_funnel_report(spark, hotel).collect()}
    assert set(rows) == {"North", "??"}
    assert rows["North"] == dict(
        parent="North", started=18, abandoned=2, compl=14, abandoned_rt=11, completed_rt=78, res_rt=100, sent=0, pending=0, multi_room=2, mrcount=4,
        failed=0, rescued=0, confirmed=4, phoned=2, conf_rt=80, test=0, canceled=2, orig_res=10, no_show=0, not_honored=0, confnights=12,
        nights_per=Decimal("3.0"))
    assert (rows["??"]["started"], rows["??"]["no_show"], rows["??"]["sent"], rows["??"]["res_rt"]) == (4, 2, 2, 50)


def test_collections(spark, hotel):
    """Booking 1 is paid; booking 2 has a paid and an unknown code; booking 12 has no company and isn't billed."""
    rows = {r.family_name: r.asDict() for r in bookings.collections_report(spark, hotel).collect()}
    zero = dict.fromkeys(("nc", "cs", "dp", "nf", "nr", "z", "code_6", "uc"), 0)
    assert rows == {
        "North": zero | dict(family_name="North", orig_res=6, pmlr=2, c=1, ns=0, other=1, non_pending=3, pending=2, pct_pending=50, pct_paid=33),
        "NA": zero | dict(family_name="NA", orig_res=1, pmlr=0, c=0, ns=1, other=0, non_pending=0, pending=0, pct_pending=100, pct_paid=0)}


def test_quality_counts(spark, hotel):
    got = {r.check_name: r.rows for r in bookings.booking_quality_report(spark, hotel).collect()}
    assert got == {"status_not_canonical": 3, "empty_confid": 0, "empty_prop_id": 0, "zero_compid": 1, "unknown_chain": 1, "order_missing": 1,
                   "order_repeated": 1, "address_missing": 4, "collection_orphan": 1, "negative_stay": 1}


def test_monthly_funnel(spark, odd_dir):
    """Months of a family add up to the family's counts, and each is that of its own rows."""
    monthly = bookings.family_monthly_funnel(spark, odd_dir).collect()
    names = ["started", "abandoned", "completed", "booked", "attempted", "confirmed_or_phoned"]
    want = {r.family: tuple(r[n] for n in names) for r in bookings.funnel_status_counts(spark, odd_dir).collect()}
    nights = {r.family: r.confnights for r in bookings.room_nights(spark, odd_dir).collect()}
    sums, stayed = defaultdict(lambda: [0] * 6), Counter()
    for r in monthly:
        sums[r.family] = [a + r[n] for a, n in zip(sums[r.family], names)]
        stayed[r.family] += r.confnights
    assert {f: tuple(s) for f, s in sums.items()} == want and dict(stayed) == nights
    family = {r.propertycode: r.family for r in bookings.reservation_chain_family(spark, odd_dir).collect()}
    months = Counter((family[r.propertycode], r.arrivaldate and r.arrivaldate.date().replace(day=1)) for r in tables.reservations(spark, odd_dir).collect())
    assert {(r.family, r.arrival_month): r.started for r in monthly} == months


def test_occupancy_forecast_uses_only_what_was_known(spark, odd_dir, tmp_path):
    rows = stays.occupancy_forecast(spark, odd_dir).collect()
    families = {r.family for r in bookings.reservation_chain_family(spark, odd_dir).collect()}
    nights = {dt.date(2022, 6, 1) + dt.timedelta(days=i) for i in range(28)}
    assert {(r.family, r.night) for r in rows} == {(f, n) for f in families for n in nights} and all(r.forecast >= 0 for r in rows)
    family = {r.propertycode: r.family for r in bookings.reservation_chain_family(spark, odd_dir).collect()}
    rooms = Counter()
    for r in stays.stay_night_calendar(spark, odd_dir).collect():
        rooms[family[r.propertycode], r.night] += r.rooms
    assert all(r.actual == rooms[r.family, r.night] for r in rows)
    error = lambda guess: sum((guess(r) - r.actual) ** 2 for r in rows)
    assert error(lambda r: r.forecast) <= error(lambda r: rooms[r.family, r.night - dt.timedelta(days=28)])
    # Without what was written later, the forecast stays.
    root = str(tmp_path)
    tables.reservations(spark, odd_dir).where("updated_at < timestamp_ntz'2022-06-01'").write.parquet(f"{root}/reservations.parquet")
    tables.hotel_chains(spark, odd_dir).write.parquet(f"{root}/hotel_chains.parquet")
    known = {(r.family, r.night): r.forecast for r in stays.occupancy_forecast(spark, root).collect()}
    assert all(known[r.family, r.night] == pytest.approx(r.forecast) for r in rows if (r.family, r.night) in known)


@pytest.fixture(scope="module")
def stayed(spark, tmp_path_factory):
    """Four bookings of one property, the first in two versions; all made up."""
    root, day = str(tmp_path_factory.mktemp("stays")), lambda month, n: dt.datetime(2021, month, n, 9)

    def version(resid, status, nights, amount, currency, updated):
        return (*booking(resid, resid, status, nights=nights)[:10], amount, currency, day(8, 2), updated)

    rows = {
        "reservations": [version(1, "ABANDONED", 2, 80.0, "USD", day(9, 1)), version(1, "CONFIRMED", 2, 80.0, "USD", day(9, 5)),
                         version(2, "confirmed", 4, 100.0, "eur", day(8, 2)), version(4, "PHONED", 1, 10.0, "XXX", day(9, 10)),
                         version(5, "CANCELED", 2, 50.0, "USD", day(8, 2))],
        "collections": [(1, "C1", "PM", 75.0, day(9, 20))], "hotel_chains": [("AB", "North", "Inns")],
        "fx_rates": [(1, dt.date(2021, 7, 30), "EUR", 9.0), (2, dt.date(2021, 7, 30), "EUR", 1.2), (3, dt.date(2021, 8, 3), "EUR", 7.0)]}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_revenue_and_unpaid_bookings(spark, stayed):
    """Euros count at the last rate before the booking, as corrected; one currency has no rate."""
    assert [tuple(r) for r in stays.chain_revenue_report(spark, stayed).collect()] == [("North", dt.date(2021, 9, 1), 4, 250.0, 75.0, 1)]
    assert [tuple(r) for r in stays.unpaid_booking_aging(spark, stayed, "2021-09-30").collect()] == [("North", "0-30", 2, 120.0)]


def test_nights_and_pace(spark, stayed):
    nights = {r.night.day: tuple(r)[2:] for r in stays.stay_night_calendar(spark, stayed).collect()}
    assert nights == {10: (3, 3, 70.0, 35.0), 11: (2, 0, 70.0, 35.0), 12: (1, 0, 30.0, 30.0), 13: (1, 0, 30.0, 30.0)}
    pace = {r.days_before: r.bookings for r in stays.booking_pace_report(spark, stayed).collect()}
    assert pace == {90: 0, 60: 0, 30: 1, 14: 1, 7: 1, 0: 2}
