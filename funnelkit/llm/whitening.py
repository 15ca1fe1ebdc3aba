"""Whiten embeddings by a Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

Vectors become whole numbers in fixed point, so that counts, sums and
distances from the centre are exact. With ``X`` the centred rows, products
``Xv`` and ``X'u`` alternate over all partitions and turn ``X`` into a small
matrix with two diagonals, whose singular values and vectors lead to the
principal components. Both families of vectors are fully reorthogonalised,
twice each.

A left vector has an entry for every row. It is never stored: it is always
``X`` times a short vector, which the tasks apply to their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import write_and_reread

SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size count as this size.
LARGEST = 1 << 40
#: A direction with less than this share of the greatest deviation is rounding, not a component.
LEAST_DEVIATION = 1e-10
#: Rows that are multiplied at a time.
ROWS = 2048


def _fixed_point(vectors: pa.Array) -> pa.Array:
    """Each vector as little-endian 64-bit integers ``floor(64 * c) + 1000000``; null if an entry isn't finite."""
    ends = vectors.offsets.to_numpy().astype(np.int64)
    flat = vectors.values.slice(ends[0], ends[-1] - ends[0]).cast(pa.float64())
    entries = flat.to_numpy(zero_copy_only=False)  # a null becomes NaN
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    ends -= ends[0]
    usable = (bad[ends[1:]] == bad[ends[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
    whole = np.clip(np.floor(np.nan_to_num(entries) * SCALE), -LARGEST, LARGEST).astype("<i8") + SHIFT
    data = whole.tobytes()
    return pa.array([data[8 * a:8 * b] if ok else None for a, b, ok in zip(ends.tolist(), ends[1:].tolist(), usable.tolist())], pa.binary())


class Centre(NamedTuple):
    """The mean of ``n`` whole-number vectors, as whole numbers and a remainder over ``n``."""

    n: int
    floor: np.ndarray
    rest: np.ndarray

    def whole(self, packed: pa.Array) -> np.ndarray:
        """Rows less the whole part of the mean."""
        return np.frombuffer(b"".join(packed.to_pylist()), "<i8").reshape(len(packed), -1) - self.floor

    def rows(self, packed: pa.Array) -> np.ndarray:
        return self.whole(packed) - self.rest / self.n

    def deviation(self, packed: pa.Array) -> list[int | None]:
        """Sum of ``(n * x - S) ** 2`` of each row, where ``S`` are the sums; null beyond a 64-bit integer."""
        x, rest = self.whole(packed), self.rest
        far = float(np.abs(x).max(initial=0))
        if far * max(far, self.n) * x.shape[1] >= 2 ** 62:
            x, rest = x.astype(object), rest.astype(object)  # Python's integers have no limit
        squares, mixed, last = (x * x).sum(axis=1), (x * rest).sum(axis=1), sum(int(r) ** 2 for r in self.rest)
        found = [self.n ** 2 * int(a) - 2 * self.n * int(b) + last for a, b in zip(squares, mixed)]
        return [d if d < 2 ** 63 else None for d in found]


def _summed(vectors: DataFrame, kind: str, work: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all runs of rows of what ``work`` returns, an array of the same size each time."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                found = work(batch.column(0)[i:i + ROWS])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = vectors.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, found))])


class Components(NamedTuple):
    """Unit ``directions`` as columns, with the ``variance`` along each, greatest first; ``total`` is that of all dimensions."""

    directions: np.ndarray
    variance: np.ndarray
    total: float


def _orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector


def bidiagonalise(vectors: DataFrame, centre: Centre, most: int) -> Components:
    """Up to ``most`` principal components of the rows of packed vectors.

    Ends when those found are exact to rounding and all directions not yet
    searched hold less variance together than the last of them; at the latest
    after as many steps as there are dimensions.
    """
    size, rng = len(centre.floor), np.random.default_rng(0)
    total = _summed(vectors, "double", lambda x: (centre.rows(x) ** 2).sum(keepdims=True).reshape(1))[0]
    right, left = np.zeros((size, 0)), np.zeros((size, 0))  # columns of V, and of W where U = X W
    images = np.zeros((size, 0))  # X'u for each left vector u
    diagonals = np.zeros((size, size))
    last, tiny = np.zeros(size), np.sqrt(total) * np.finfo(float).eps * size
    for j in range(size):
        link = np.linalg.norm(last)
        if link <= tiny:  # nothing leads on from here: begin anew in what is left
            last, link = _orthogonal(rng.normal(size=size), right), 0.0
        v = last / np.linalg.norm(last)
        if j:
            diagonals[j - 1, j] = link
        right = np.column_stack([right, v])

        def along(x: pa.Array, v=v, left=left) -> np.ndarray:
            rows = centre.rows(x)
            return (rows @ left).T @ (rows @ v)

        w = v - left @ _summed(vectors, "double", along) if j else v

        def back(x: pa.Array, w=w, left=left) -> np.ndarray:
            rows = centre.rows(x)
            u = rows @ w
            return np.concatenate([rows.T @ u, [u @ u], (rows @ left).T @ u])

        found = _summed(vectors, "double", back)
        image, square, slip = found[:size], found[size], found[size + 1:]
        w, image = w - left @ slip, image - images @ slip
        length = np.sqrt(max(square - slip @ slip, 0.0))
        if length <= tiny:
            w, image, length = np.zeros(size), np.zeros(size), 0.0
        else:
            w, image = w / length, image / length
        diagonals[j, j] = length
        left, images = np.column_stack([left, w]), np.column_stack([images, image])
        last = _orthogonal(image, right)
        if j + 1 >= min(most, size):
            ours, deviations, theirs = np.linalg.svd(diagonals[:j + 1, :j + 1])
            wanted = min(most, size)
            loose = np.linalg.norm(last) * np.abs(ours[-1, :wanted]).max()
            unseen = total - (deviations ** 2).sum()
            if j + 1 == size or loose <= tiny / size and unseen < deviations[wanted - 1] ** 2:
                break
    kept = np.flatnonzero(deviations[:wanted] > LEAST_DEVIATION * deviations[0])
    return Components(right @ theirs.T[:, kept], deviations[kept] ** 2 / centre.n, total / centre.n)


def whiten(table: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each usable vector.

    ``whitened`` has one value a component, ``explained`` the component's share
    of the variance. Over all rows the values have variance 1 and are
    uncorrelated; ``identity_error`` is the largest departure from that.

    Vectors that are null or have an entry that is null, infinite or NaN are
    left out, and so are those whose length isn't the most frequent one (of
    equally frequent ones, the greatest). Ids may be null or repeat. Fewer than
    ``most`` values result where the vectors have fewer independent directions;
    none if all are equal.
    """
    spark = table.sparkSession
    packed, _ = write_and_reread(table.select(F.col(id_col).alias("vec_id"), F.arrow_udf(_fixed_point, "binary")(F.col(vector_col).cast("array<double>")).alias("x"))
                                 .where("x is not null"), "vectors")
    lengths = packed.groupBy(F.octet_length("x").alias("bytes")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("bytes")).first()
    result = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if lengths is None or not lengths["bytes"]:
        return spark.createDataFrame([], result)
    packed, n = packed.where(F.octet_length("x") == lengths["bytes"]), lengths["n"]
    vectors = packed.select("x").persist(StorageLevel.MEMORY_AND_DISK)
    zero = Centre(n, np.zeros(lengths["bytes"] // 8, np.int64), np.zeros(1, np.int64))
    sums = _summed(vectors, "long", lambda x: zero.whole(x).sum(axis=0))
    centre = Centre(n, sums // n, sums % n)
    found = bidiagonalise(vectors, centre, most)
    project = found.directions / np.sqrt(found.variance)

    def spread(x: pa.Array) -> np.ndarray:
        values = centre.rows(x) @ project
        return (values.T @ values).ravel()

    size = len(found.variance)
    error = float(np.abs(_summed(vectors, "double", spread).reshape(size, size) / n - np.eye(size)).max()) if size else 0.0
    vectors.unpersist()
    explained = (found.variance / found.total).tolist()

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def placed(x: pa.Array) -> pa.Array:
        values = np.concatenate([centre.rows(x[i:i + ROWS]) @ project for i in range(0, len(x), ROWS)] or [np.zeros((0, size))])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([pa.array(centre.deviation(x) if len(x) else [], pa.int64()), lists], ["deviation", "whitened"])

    return packed.withColumn("at", placed("x")).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "at.deviation", "at.whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
