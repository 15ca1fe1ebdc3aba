import datetime as dt

import pytest

from funnelkit.functions.dates import shard_date


def test_shard_dates(spark):
    rows = spark.createDataFrame([(t,) for t in ("20240229", "20230229", "2024-1-1", "202401", "", None, "20240101x")], "t string")
    assert [r[0] for r in rows.select(shard_date("t")).collect()] == [dt.date(2024, 2, 29)] + [None] * 6
    assert [r[0] for r in rows.where("t is null or t = '20240229'").select(shard_date("t", strict=True)).collect()] == [dt.date(2024, 2, 29), None]
    with pytest.raises(Exception, match="not a yyyyMMdd date: 20230229"):
        rows.where("t = '20230229'").select(shard_date("t", strict=True)).collect()
