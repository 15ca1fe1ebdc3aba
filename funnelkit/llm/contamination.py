"""Find benchmark items in training texts, edited or paraphrased copies included.

Runs of three words that are rare by chance seed the search. How rare follows
from the frequency of each word in the whole corpus, not from how often the
run occurs, so an item that leaked into a third of all documents keeps its
seeds. Where a text has a seed, Smith-Waterman alignment scores the passage
around it against the whole item; the score tolerates changed, added and
missing words.

Scripts that put no space between words are cut into characters, each of which
counts as a word. An item of one or two words is its own seed, and is searched
for only if it is rare by chance.

The benchmark is the stated set of queries and goes to every task, in parts if
it has more than :data:`MOST_BYTES`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import in_parts, in_runs, lower_words

SEED_WORDS = 3
#: A seed may turn up by chance at most once in so many words.
RARE = 1_000_000
MATCH, CHANGE, GAP = 2, -1, 1
#: Score as a share of a perfect copy's. 0.7 is reached if four of five words are kept and the fifth is changed.
LEAST_SCORE = 0.7
MOST_BYTES = 8_000_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Letters of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
                      "|[^\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
OTHER = -1
#: Texts that are split into words at a time, which bounds the memory of a task.
TEXTS = 3000


def bare_words(word: str) -> list[str]:
    """A lower-case word without the punctuation around it, its characters if it is in a script without spaces."""
    if word.isascii():
        return [word] if word.isalnum() else [w for w in [EDGES.sub("", word)] if w]
    return [w for part in UNSPACED.findall(word) if (w := EDGES.sub("", part))]


def word_codes(texts: pa.Array, number: dict[str, int]) -> list[np.ndarray]:
    """Each text as the numbers of its words; :data:`OTHER` for unknown ones, bare punctuation left out."""
    strings, codes, ends = lower_words(texts)
    known, sizes = [], np.ones(len(strings), np.int32)  # of the words in each distinct string between spaces
    for i, string in enumerate(strings):
        if string.isalnum() and string.isascii():
            known.append(number.get(string, OTHER))
        else:
            words = bare_words(string)
            known += [number.get(w, OTHER) for w in words]
            sizes[i] = len(words)
    known, first = np.array(known, np.int64), np.cumsum(sizes, dtype=np.int32) - sizes
    places = sizes[codes]
    after = np.cumsum(places, dtype=np.int64)
    if (sizes > 1).any():
        known = known[np.arange(after[-1]) + np.repeat(first[codes] - after + places, places)]
    else:
        known = known[first[codes[places > 0]]]
    ends = np.concatenate([[0], after])[ends].tolist()
    return [known[a:b] for a, b in zip(ends, ends[1:])]


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the score of a perfect copy of ``item``."""
    step = np.arange(len(passage) + 1) * GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, CHANGE), row[1:] - GAP)
        row = np.maximum(np.maximum.accumulate(new + step) - step, 0)  # words of the passage left out
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


class ItemFinder:
    """The benchmark's items by their rare seeds."""

    def __init__(self, ids: list, items: list[np.ndarray], number: dict[str, int], counts: np.ndarray):
        self.ids, self.items, self.number, self.base = ids, items, number, len(number) + 1
        places = [defaultdict(list) for _ in range(SEED_WORDS)]  # for seeds of one word and more
        chance = np.maximum(counts, 1) / max(counts.sum(), 1)
        for i, item in enumerate(items):
            size = min(len(item), SEED_WORDS)
            if size:
                by_chance = np.lib.stride_tricks.sliding_window_view(chance[item], size).prod(axis=1)
                rare = max(1 / RARE, by_chance.min()) if size == SEED_WORDS else 1 / RARE
                keys = self.keys(item, size)
                for at in np.flatnonzero(by_chance <= rare).tolist():
                    places[size - 1][int(keys[at])].append((i, at))
        self.seeds = [(n + 1, np.array(sorted(p), np.int64), [p[s] for s in sorted(p)]) for n, p in enumerate(places) if p]

    def keys(self, codes: np.ndarray, size: int) -> np.ndarray:
        """One number for the run of ``size`` words at each position; -1 if it has a word outside the benchmark."""
        runs = [codes[i:len(codes) - size + 1 + i] for i in range(size)]
        key = reduce(lambda key, run: key * self.base + run, runs)
        return np.where(np.minimum.reduce(runs) >= 0, key, -1)

    def find(self, codes: np.ndarray) -> list[dict]:
        """Items in one text with their best score."""
        begins = defaultdict(set)
        for size, seeds, places in self.seeds:
            if len(codes) >= size:
                keys = self.keys(codes, size)
                at = np.flatnonzero(keys >= 0)
                seed = np.minimum(np.searchsorted(seeds, keys[at]), len(seeds) - 1)
                hit = seeds[seed] == keys[at]
                for place, s in zip(at[hit].tolist(), seed[hit].tolist()):
                    for item, offset in places[s]:
                        begins[item].add(place - offset)
        found = []
        for item, starts in begins.items():
            words, score, done = self.items[item], 0.0, -1
            slack = len(words) // 3 + 1
            for start in sorted(starts):
                if start > done and score < 1:
                    done = start + slack // 2  # seeds of one copy begin at nearly the same word
                    score = max(score, align(words, codes[max(0, start - slack):done + len(words) + slack]))
            if score >= LEAST_SCORE:
                found.append({"item_id": self.ids[item], "score": score})
        return found


def item_finders(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> list[ItemFinder]:
    """Read the benchmark in parts and weigh its words by their counts in all of ``docs``."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    return [_item_finder(docs, part, text_col) for part in in_parts(items, "text", MOST_BYTES)]


def _item_finder(docs: DataFrame, items: DataFrame, text_col: str) -> ItemFinder:
    rows = sorted(items.collect(), key=lambda r: (r["id"] is None, r["id"] or 0, r["text"]))
    texts = pa.array([r["text"] for r in rows], pa.string())
    number = {w: i for i, w in enumerate(sorted({w for string in lower_words(texts).words for w in bare_words(string)}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                for codes in word_codes(batch.column(0)[i:i + TEXTS], number):
                    total += np.bincount(codes + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["code", "n"])

    counts = np.zeros(len(number) + 1, np.int64)  # the last entry is for words outside the benchmark
    for code, n in docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code - 1] = n
    return ItemFinder([r["id"] for r in rows], word_codes(texts, number), number, counts)


def find_items(text: Column, finders: list[ItemFinder]) -> Column:
    """``item_id`` and ``score`` of each benchmark item found in each whole text; nothing in a null or empty one."""

    def found_by(finder: ItemFinder) -> Column:
        @F.arrow_udf("array<struct<item_id: long, score: double>>")
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
            for batch in batches:
                yield in_runs(batch, lambda texts: pa.array([finder.find(c) for c in word_codes(texts, finder.number)], kind), TEXTS)

        return found(text)

    return F.concat(*map(found_by, finders))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, item_id, score``: each benchmark item found in each document.

    Every row is searched, and an item given by several rows is found once for each.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.inline(find_items(F.col("text"), item_finders(docs, benchmark))))
