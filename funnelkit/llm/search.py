"""Ranked lexical search: the documents that score highest for each item, found through ball trees.

A document is a sparse vector with a whole number for each of its terms, and
an item one with the rarity of each of its own; the score is their inner
product. The items are the stated set of queries and go to every task. Each
task sorts its documents, batch by batch, into a tree of balls, every ball with
a centre and a radius. No document inside can score higher than the centre
does, plus the radius times the item's length, so balls are searched from the
most promising on, and what can't reach the best scores so far is left out.
Bounds are rounded up; scores are computed in whole numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import batch_words, in_parts, write_and_reread

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Documents of a leaf at most.
LEAF = 128
#: Texts that are split into terms at a time.
TEXTS = 2000
#: Bytes of items that are searched for at once; more are searched for in parts.
MOST_BYTES = 16_000_000
#: Documents without an id rank after all others of the same score.
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> set[str]:
    """Distinct terms: runs of letters, digits and characters beyond ASCII, with only A-Z lower-cased."""
    return set(re.split(BETWEEN_TERMS, (text or "").translate(LOWER))) - {""}


def count_terms(texts: pa.Array, number: dict[str, int]) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Each text's number of terms, and which of those in ``number`` it has how often."""
    words, codes, ends = batch_words(pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN_TERMS))
    real = np.array([w != "" for w in words], bool)[codes]
    sizes = np.diff(np.concatenate([[0], np.cumsum(real)])[ends])
    known = np.array([number.get(w, -1) for w in words], np.int64)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    pairs, times = np.unique((text * len(number) + known)[known >= 0], return_counts=True)
    starts = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(number), 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (pairs % max(len(number), 1), times)]
    return sizes, *lists


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, joined."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ByTerm:
    """Sparse rows filed by term, for products with an item's few terms."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.rows, self.values, self.n_rows = rows[order], values[order], n_rows
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts, ends = self.starts[terms], self.starts[terms + 1]
        at = _ranges(starts, ends)
        out = np.zeros(self.n_rows, self.values.dtype)
        np.add.at(out, self.rows[at], np.repeat(weights, ends - starts) * self.values[at])
        return out


class BallTree:
    """Balls around the documents of one batch, halved until few are left in each.

    Places are scaled by the square root of each term's weight, for items and
    documents alike, so frequent terms hardly widen a ball.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray):
        self.terms, local = np.unique(terms, return_inverse=True)
        self.scale = np.sqrt(weights[self.terms])
        self.ends, self.local, self.impacts = ends, local, impacts
        self.places = impacts * self.scale[local]
        squares = np.concatenate([[0.0], np.cumsum(self.places ** 2)])
        self.squares = squares[ends[1:]] - squares[ends[:-1]]
        self.radius, self.inside, self.leaves, centres = [], [], [], []
        self._ball(np.arange(len(ends) - 1), centres)
        sizes = [len(at) for at, _ in centres]
        self.centres = ByTerm(np.repeat(np.arange(len(centres)), sizes), np.concatenate([at for at, _ in centres]),
                              np.concatenate([value for _, value in centres]), len(centres), len(self.terms))
        self.radius = np.array(self.radius)

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' terms, and which document each belongs to, as its place in ``docs``."""
        starts, ends = self.ends[docs], self.ends[docs + 1]
        return _ranges(starts, ends), np.repeat(np.arange(len(docs)), ends - starts)

    def _ball(self, docs: np.ndarray, centres: list) -> int:
        name = len(centres)
        at, owner = self._entries(docs)
        terms, places = self.local[at], self.places[at]
        centre = np.bincount(terms, places, len(self.terms)) / len(docs)
        toward = lambda point: np.bincount(owner, places * point[terms], len(docs))
        squares, own = self.squares[docs], centre @ centre
        apart = squares - 2 * toward(centre) + own
        used = np.flatnonzero(centre)
        centres.append((used, centre[used]))
        self.radius.append(np.sqrt(max(apart.max(), 0) + 1e-9 * (squares.max() + own)))  # rounding never makes it too small
        self.inside.append(())
        self.leaves.append(None)
        if len(docs) <= LEAF:
            self.leaves[name] = docs, ByTerm(owner, terms, self.impacts[at], len(docs), len(self.terms))
            return name
        far = []
        for _ in range(2):  # a document far out, then the one farthest from it
            far.append(np.argmax(apart))
            mine = owner == far[-1]
            point = np.bincount(terms[mine], places[mine], len(self.terms))
            apart = squares - 2 * toward(point) + point @ point
            far.append(point)
        order = np.argsort(toward(far[1] - far[3]), kind="stable")
        half = len(docs) // 2
        self.inside[name] = self._ball(docs[order[:half]], centres), self._ball(docs[order[half:]], centres)
        return name

    def search(self, item: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge this batch's best documents for an item into the ``best`` scores and ids so far."""
        at = np.minimum(np.searchsorted(self.terms, item), len(self.terms) - 1)
        known = self.terms[at] == item
        at, weights = at[known], weights[known]
        if not len(at):
            return best
        bounds = self.centres.products(at, self.scale[at]) + np.sqrt(weights.sum()) * self.radius
        bounds = bounds * (1 + 1e-9) + 1
        agenda = [(-bounds[0], 0)]
        while agenda:
            bound, ball = heappop(agenda)
            least = best[0][-1] if len(best[0]) == top else 1
            if -bound < least:
                break
            for child in self.inside[ball]:
                if bounds[child] >= least:
                    heappush(agenda, (-bounds[child], child))
            if self.leaves[ball]:
                docs, filed = self.leaves[ball]
                scores = filed.products(at, weights)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    scores, found = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids[docs[good]]])
                    order = np.lexsort([found, -scores])[:top]
                    best = scores[order], found[order]
        return best


def _search(docs: DataFrame, items: list, top: int, text_col: str, id_col: str) -> DataFrame:
    """``item, doc_id, score`` of the best documents for each of ``items``, by their place in the list."""
    spark = docs.sparkSession
    asked = [terms_of(r["text"]) for r in items]
    number = {w: i for i, w in enumerate(sorted(set().union(*asked)))}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                run = batch.slice(i, TEXTS)
                sizes, terms, times = count_terms(run.column(1), number)
                yield pa.RecordBatch.from_arrays([run.column(0), pa.array(sizes, pa.int64()), terms, times], ["doc_id", "n", "terms", "times"])

    rows, _ = write_and_reread(docs.select(F.col(id_col).cast("long"), F.col(text_col))
                               .mapInArrow(counted, "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    n_docs, n_terms = rows.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(number))
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' own terms
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    queries = [np.array(sorted(number[w] for w in words), np.int64) for words in asked]

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            doc_id, n, terms, times = batch.columns
            ends, tf = terms.offsets.to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
            if not len(tf):
                continue
            length = 10 + 90 * n.to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, np.diff(ends)))
            tree = BallTree(ends - ends[0], terms.flatten().to_numpy(), impacts, weights)
            ids = doc_id.fill_null(NO_ID).to_numpy()
            best = [tree.search(q, weights[q], ids, b, top) for q, b in zip(queries, best)]
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            ids = np.concatenate([x for _, x in best])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=ids == NO_ID),
                                              pa.array(np.concatenate([s for s, _ in best]))], ["item", "doc_id", "score"])

    found = rows.where(F.size("terms") > 0).mapInArrow(best_of_task, "item long, doc_id long, score long")
    names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(items)], "item long, item_id long")
    return found.join(names, "item")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest score above 0 for each item.

    A term's weight grows as fewer documents hold it; a document's number for
    it grows with its occurrences, less so in longer documents. Equal scores
    rank by id, documents without an id last. Null and empty texts have no
    terms: they are never found, and such items find nothing. Equal rows of
    ``items`` count once; equal ids with different texts are ranked apart.
    """
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    found = None
    for part in in_parts(asked, "text", MOST_BYTES):
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(docs, part.collect(), top, text_col, id_col).withColumn("rank", F.row_number().over(order)) \
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found
