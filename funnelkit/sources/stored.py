"""Tables that jobs write and later runs read, replace in part or add to.

They are plain partitioned Parquet folders, replaced partition by partition by
Spark's dynamic overwrite: a job that is run again rewrites the partitions it
is about and leaves the others. Any of them may be deleted between runs; the
next run then writes it anew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_stored(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a stored table, none before it is first written."""
    return spark.read.schema(schema).parquet(path) if is_stored(spark, path) else spark.createDataFrame([], schema)


def distinct_in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows, nested values compared, dealt out in ranges of ``columns``.

    Repeats meet in one task, and so do the rows of a partition of the first
    column. So whole rows are shuffled once, for finding repeats and for writing.
    """
    return rows.repartitionByRange(*columns).dropDuplicates()


def replace_partitions(rows: DataFrame, path: str, column: str, emptied: Iterable[str] = (), inner: Iterable[str] = (),
                       in_order: bool = False) -> None:
    """Write ``rows`` in place of the partitions of ``column``, and of ``inner`` columns within, that they belong to.

    ``rows`` may be read from the same table. Partitions that have lost all
    their rows must be named in ``emptied``. Rows that are ``in_order`` of
    ``column`` are written as they lie.
    """
    # Rows of one partition come together, in as many files as their size needs.
    rows = rows if in_order else rows.hint("rebalance", column)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column, *inner).parquet(path))
    for value in emptied:
        folder = f"{path}/{column}={value}"
        if is_stored(rows.sparkSession, folder):
            rows.drop(column).where("false").write.mode("overwrite").parquet(folder)


def is_one_of(column: Column, values: Iterable[str | None]) -> Column:
    """A filter for rows whose ``column`` is among ``values``, null included; it reaches the Parquet scan."""
    values = set(values)
    known = column.isin(sorted(values - {None}))
    return known | column.isNull() if None in values else known


# --------------------------------------------------------------------------- what has been loaded

SHARDS = T.StructType([
    T.StructField("event_date", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("content", T.StringType()), T.StructField("kept", T.LongType()),
])


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of whole rows. Unlike a plain one, it changes when a value moves to a field that was null."""
    def leaves(column: Column, kind: T.DataType) -> list[Column]:
        inner = [x for f in kind for x in leaves(column[f.name], f.dataType)] if isinstance(kind, T.StructType) else [column]
        return [column.isNull(), *inner]
    return F.xxhash64(F.lit(seed), *[x for f in rows.schema for x in leaves(F.col(f.name), f.dataType)])


def shard_contents(rows: DataFrame, kept: Column) -> dict[str | None, tuple]:
    """For each shard date its number of rows, a checksum of them and how many are ``kept``; one entry a date.

    The checksum is a sum over rows, so their order doesn't matter and repeats do.
    """
    found = rows.groupBy("event_date").agg(
        F.count("*"), F.sum(row_hash(rows).cast("decimal(20,0)")).cast("string"), F.count_if(kept)).collect()
    return {date: tuple(rest) for date, *rest in found}


def loaded_shards(spark: SparkSession, path: str) -> dict[str | None, tuple]:
    """What :func:`note_shards` last wrote."""
    return {date: tuple(rest) for date, *rest in read_stored(spark, path, SHARDS).collect()}


def note_shards(spark: SparkSession, path: str, shards: dict[str | None, tuple]) -> None:
    """Keep the contents of the shards that are loaded by now. Without this note, all are loaded again."""
    rows = [(date, *rest) for date, rest in shards.items()]
    spark.createDataFrame(rows, SHARDS).coalesce(1).write.mode("overwrite").parquet(path)


def in_date_order(dates: Iterable[str | None]) -> list[str | None]:
    return sorted(dates, key=lambda d: (d is not None, d or ""))
