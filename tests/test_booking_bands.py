"""Lead-time bands at their edges, and the channel funnel's per-channel order counting."""

from pyspark.sql import functions as F

from funnelkit.plans.bookings import lead_time_band


def test_lead_time_band_edges(spark):
    days = [None, -1, 0, 1, 7, 8, 30, 31, 90, 91, 400]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r.band for r in df.select(lead_time_band(F.col("d")).alias("band")).collect()]
    assert got == ["unknown", "negative", "same day", "1-7", "1-7", "8-30", "8-30", "31-90", "31-90", "91+", "91+"]


def test_channel_funnel_counts_each_matching_order_and_address_row(spark, tmp_path):
    import datetime
    from funnelkit import schemas
    from funnelkit.plans.bookings import order_channel_funnel
    root = str(tmp_path / "tables")
    t = datetime.datetime(2021, 9, 1, 15, 0)
    res = [(1, 10, "C1", "CONFIRMED", "AB1", "p", 1, None, t, t + datetime.timedelta(days=2), 90.0, "USD", t, t),
           (2, 20, "C2", "abandoned", "ZZ9", "p", 1, None, t, t + datetime.timedelta(days=1), 50.0, "USD", t, t),
           (3, 30, "C3", "CONFIRMED", "AB2", "p", 1, None, t, t, 10.0, "USD", t, t)]   # order 30 is missing
    orders = [(10, t, "web", 90.0, "USD"), (10, t, " Web ", 90.0, "USD"), (20, t, None, 50.0, "USD")]
    addresses = [(1, 10, "guest", "Ann", "Lee", "a@example.test", "US"),   # made-up guest rows for the test
                 (2, 10, "billing", "Ann", "Lee", "a@example.test", "US")]
    spark.createDataFrame(res, schemas.RESERVATIONS).write.parquet(f"{root}/reservations.parquet")
    spark.createDataFrame(orders, schemas.BOOKING_ORDERS).write.parquet(f"{root}/booking_orders.parquet")
    spark.createDataFrame(addresses, schemas.ORDER_ADDRESSES).write.parquet(f"{root}/orderaddresses.parquet")
    spark.createDataFrame([("AB", "Family A", "Chain A")], schemas.HOTEL_CHAINS).write.parquet(
        f"{root}/hotel_chains.parquet")
    got = {(r.parent, r.order_channel): r for r in order_channel_funnel(spark, root).collect()}
    assert set(got) == {("Family A", "web"), ("??", "(none)")}
    web = got[("Family A", "web")]
    # Two order rows (both 'web' once trimmed and lower-cased) times two address rows.
    assert (web.started, web.confirmed, web.orig_res, web.confnights) == (4, 4, 4, 8)
    none = got[("??", "(none)")]
    assert (none.started, none.abandoned, none.compl) == (1, 1, 0)
