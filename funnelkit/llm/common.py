"""Helpers shared by the corpus operators: distinct words of a batch, memos and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import storage_root


class Memo(dict):
    """Values computed once per key inside a Python worker, with bounded memory.

    Texts repeat their words, so work done per distinct word is looked up for
    every later occurrence. At ``limit`` keys the memo starts afresh.
    """

    def __init__(self, compute: Callable, limit: int = 800_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        self.trim()
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        """Make room; call it before adding many keys at once."""
        if len(self) >= self.limit:
            self.clear()


def in_runs(texts: pa.Array, work: Callable[[pa.Array], pa.Array], most: int = 4000) -> pa.Array:
    """``work`` done on at most ``most`` texts at a time, which bounds the memory of a task.

    What a run has freed goes back to the system: Spark keeps the process for later tasks.
    """
    done = []
    for i in range(0, max(1, len(texts)), most):
        done.append(work(texts[i:i + most]))
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(done)


class BatchWords(NamedTuple):
    """The texts of a batch as numbered words, so that work on a word is done once."""

    words: list[str]  # distinct
    codes: np.ndarray  # every word of all texts in order, as its place in ``words``
    ends: np.ndarray  # text i has codes[ends[i]:ends[i + 1]]


def coded_words(lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The fields of :class:`BatchWords` with the words still in Arrow."""
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), lists.offsets.to_numpy()


def batch_words(lists: pa.ListArray) -> BatchWords:
    words, codes, ends = coded_words(lists)
    return BatchWords(words.to_pylist(), codes, ends)


def lower_words(texts: pa.Array) -> BatchWords:
    """Lower-case words between white space; a null text is an empty one. Empty words may occur."""
    return batch_words(pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null(""))))


def joined_by_text(values: list[bytes] | pa.BinaryArray, codes: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The value of each word of a text, joined, for each text."""
    every = (values if isinstance(values, pa.Array) else pa.array(values, pa.binary())).take(pa.array(codes))
    offsets = np.frombuffer(every.buffers()[1], np.int32, len(every) + 1)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets[ends].tobytes()), every.buffers()[2]])


def in_parts(items: DataFrame, text_col: str, most_bytes: int) -> list[DataFrame]:
    """``items`` in parts of about ``most_bytes`` of text at most, each small enough to go to every task; at least one."""
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // most_bytes + 1
    place = F.pmod(F.xxhash64(*items.columns), F.lit(parts))
    return [items.where(place == i) for i in range(parts)] if parts > 1 else [items]


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``keyed``, which has one row a ``key`` and in ``n`` the number of ``rows`` with it.

    Keys with more than a thousandth of all rows, so a thousand at most, go to
    every task. The others are joined by shuffle, where none can fill a task.
    """
    total = rows.count()
    frequent = F.col("n") * 1000 > total
    hot, others = keyed.where(frequent).drop("n"), keyed.where(~frequent).drop("n")
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(others, key))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder that the driver and all executors share."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


#: Tables made in this process that :func:`temporary_tables` will remove.
_made: list[str] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`write_and_reread` makes inside the block when it ends.

    What is to last must be written elsewhere, or made outside, before then.
    """
    earlier = len(_made)
    try:
        yield
    finally:
        while len(_made) > earlier:
            remove(spark, _made.pop())


def write_and_reread(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Store ``df`` in the shared folder and go on from the stored rows.

    Later steps then neither repeat the work above nor depend on an executor
    that may be lost. Returns the rows and their path for :func:`remove`.
    """
    path = new_folder(df.sparkSession, name)
    _made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def with_places(df: DataFrame, name: str = "_place") -> DataFrame:
    """Add a column that tells all rows apart, equal ones included: the file and line that each is stored in.

    It stays the same when the rows are read again. Rows that don't come from files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.select("*", place.alias(name))
    except AnalysisException:
        return write_and_reread(df, "rows")[0].select("*", place.alias(name))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`write_and_reread` made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
