"""Language of each word in mixed text, by a linear-chain conditional random field.

A word speaks for a language by its letters (all n-grams of up to 3), its
affixes (up to 4 letters at either end) and the lexicons that list it; learned
transitions say how readily a text changes language from one word to the next.
The forward-backward algorithm turns both into the probability of each
language at each word. A text's language is the one with the highest mean.

Training texts have one language each. Spans of them are shuffled into mixed
text, which shows the model both the words and the changes. It is fitted on
the Spark driver from about :data:`SAMPLE_TEXTS` different texts a language, at
most twice as many, and :data:`SAMPLE_WORDS` words of each; these bounds hold at
any corpus size, however often a text or an id repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import BatchWords, in_runs, lower_words

SAMPLE_TEXTS, SAMPLE_WORDS = 400, 150
BUCKETS = 1 << 18
UNKNOWN = "und"


def letters(word: str) -> str:
    """The lower-case letters of a word; empty if it has none."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def ngram_buckets(words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at each letter and whether it counts; and where words start."""
    code = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(code)) - np.repeat(starts, sizes)
    left = np.repeat(sizes, sizes) - place
    found, rolled = [], np.zeros(len(code), np.uint64)
    padded = np.concatenate([code, np.zeros(5, np.uint64)])
    for n in range(1, 6):
        rolled = rolled * np.uint64(1_000_003) + padded[n - 1:n - 1 + len(code)] + np.uint64(n)
        bucket = (rolled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
        found.append((bucket, (left >= n) if n <= 3 else (left == n) | (place == 0) & (left > n)))
    return found, starts


def marginals(emission: np.ndarray, sizes: np.ndarray, change: np.ndarray, changes: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label at each position, by forward-backward over all sequences side by side.

    ``emission`` (log scale) joins the sequences; each has at least one position. It is overwritten, which saves memory.
    The expected number of each change between neighbours is added to ``changes``.
    """
    order = np.argsort(-sizes, kind="stable")
    first, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
    emission -= emission.max(axis=1, keepdims=True)
    seen = np.exp(emission, out=emission)
    step = np.exp(change - change.max())
    out = np.empty_like(seen)
    live = np.searchsorted(-length, -np.arange(length[0]), side="left")  # sequences longer than t
    ahead = np.ones((len(sizes), seen.shape[1]), seen.dtype)
    for t, k in enumerate(live.tolist()):
        at = first[:k] + t
        here = (ahead[:k] @ step if t else ahead[:k]) * seen[at]
        here /= here.sum(axis=1, keepdims=True)
        out[at] = ahead[:k] = here
    behind = np.ones_like(ahead)
    for t, k in reversed(list(enumerate(live.tolist()))):
        at = first[:k] + t
        if t and changes is not None:
            pairs = out[at - 1][:, :, None] * step * (seen[at] * behind[:k])[:, None, :]
            changes += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = out[at] * behind[:k]
        out[at] = both / both.sum(axis=1, keepdims=True)
        back = (behind[:k] * seen[at]) @ step.T
        behind[:k] = back / back.sum(axis=1, keepdims=True)
    return out


class LanguageModel:
    """Weights of the random field; ``fit`` learns them from ``(language, words)`` samples."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.ngrams = np.zeros((BUCKETS, n), np.float32)
        self.listed = np.zeros((n, n), np.float32)
        self.change = np.zeros((n, n), np.float32)
        self.lexicon: dict[str, np.ndarray] = {}

    def lists(self, words: list[str]) -> np.ndarray:
        none = np.zeros(len(self.languages), np.float32)
        return np.array([self.lexicon.get(w, none) for w in words], np.float32).reshape(len(words), -1)

    def emissions(self, words: list[str]) -> np.ndarray:
        """How strongly each word speaks for each language (log scale)."""
        total = self.lists(words) @ self.listed
        grams, starts = ngram_buckets(words)
        for bucket, counts in grams:
            total += np.add.reduceat(self.ngrams[bucket] * counts[:, None], starts, axis=0)
        return total

    def fit(self, samples: list[tuple[str, list[str]]], epochs: int = 30, seed: int = 7) -> LanguageModel:
        rng = np.random.default_rng(seed)
        n = len(self.languages)
        label_of = {lang: i for i, lang in enumerate(self.languages)}
        spans, texts_with = [], Counter()
        for lang, words in samples:
            label = label_of[lang]
            texts_with.update({(w, label) for w in words})
            at = 0
            while at < len(words):
                size = int(rng.integers(4, 25))
                spans.append((label, words[at:at + size]))
                at += size
        for (word, label), times in texts_with.items():
            if times >= 3:
                self.lexicon.setdefault(word, np.zeros(n, np.float32))[label] = 1
        spans = [spans[i] for i in rng.permutation(len(spans))]
        vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, span in spans for w in span))}
        known = list(vocabulary)
        word = np.array([vocabulary[w] for _, span in spans for w in span])
        truth = np.repeat([label for label, _ in spans], [len(span) for _, span in spans])
        sizes = np.array([len(word[i:i + 50]) for i in range(0, len(word), 50)])
        inner = np.ones(len(word), bool)
        inner[::50] = False  # positions with a word before them in their sequence
        grams, starts = ngram_buckets(known)
        owner = np.repeat(np.arange(len(known)), np.diff([*starts, len(grams[0][0])]))
        bucket = np.concatenate([b[c] for b, c in grams])
        owner = np.concatenate([owner[c] for _, c in grams])
        lists, right = self.lists(known), np.eye(n, dtype=np.float32)[truth]
        weights = [self.ngrams, self.listed, self.change]
        squares = [np.full_like(w, 1e-8) for w in weights]
        changes = np.zeros((n, n))
        np.add.at(changes, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
        for _ in range(epochs):
            emission = self.emissions(known)[word]
            expected = np.zeros((n, n))
            guess = marginals(emission, sizes, self.change, expected)
            miss = np.stack([np.bincount(word, (right - guess)[:, k], len(known)) for k in range(n)], axis=1)
            slopes = [np.stack([np.bincount(bucket, miss[owner, k], BUCKETS) for k in range(n)], axis=1),
                      lists.T @ miss, changes - expected]
            for w, square, slope in zip(weights, squares, slopes):
                slope = slope / len(word) - 1e-7 * w
                square += slope ** 2
                w += 0.3 * slope / np.sqrt(square)
        return self


def label_words(model: LanguageModel, texts: pa.Array) -> tuple[BatchWords, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch; which of them have letters; how many of those each text has; their probabilities."""
    found = lower_words(texts)
    known = [letters(w) for w in found.words]
    spoken = np.array([bool(w) for w in known])
    table = np.zeros((len(known), len(model.languages)), np.float32)
    for at in np.array_split(np.flatnonzero(spoken), spoken.sum() // 20_000 + 1):
        if len(at):
            table[at] = model.emissions([known[i] for i in at])
    inside = spoken[found.codes]
    sizes = np.diff(np.concatenate([[0], np.cumsum(inside)])[found.ends])
    chances = marginals(table[found.codes[inside]], sizes[sizes > 0], model.change) if inside.any() else table[:0]
    return found, inside, sizes, chances


def text_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    """The likeliest language of each text and its mean probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if model.languages and len(texts):
        _, _, sizes, chances = label_words(model, texts)
        some = sizes > 0
        if some.any():
            sums = np.add.reduceat(chances, (np.cumsum(sizes) - sizes)[some], axis=0, dtype=np.float64)
            means = sums / sizes[some, None]
            best[some], score[some] = means.argmax(axis=1), np.minimum(means.max(axis=1), 1.0)
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang", "score"])


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on the rows with a text and a language; ids only choose the sample."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    chance = F.col("hash") / F.lit(2.0 ** 64) + 0.5
    words = F.split(F.lower(F.btrim("text")), r"\s+")
    start = F.pmod("hash", F.greatest(F.lit(1), F.size("words") - SAMPLE_WORDS)).cast("int") + 1
    sample = rows.withColumn("hash", F.xxhash64("id", "text")).where(chance < F.element_at(share, F.col("lang"))) \
        .select("hash", "lang", words.alias("words")) \
        .select("hash", "lang", F.slice("words", start, F.lit(SAMPLE_WORDS)).alias("words")) \
        .dropDuplicates(["hash", "lang"]).orderBy("hash", "lang").limit(2 * SAMPLE_TEXTS * len(counts)).collect()
    return LanguageModel(sorted(counts)).fit([(r["lang"], [w for w in map(letters, r["words"]) if w]) for r in sample])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (its mean probability) of each whole text; ``und`` and 0 without any letter."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_runs(batch, lambda texts: text_languages(model, texts), 1500)

    return predicted(text).alias("predicted")


def word_languages(text: Column, model: LanguageModel) -> Column:
    """The language of each space-separated word of a text, null for words without a letter."""

    @F.arrow_udf("array<string>")
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, inside, _, chances = label_words(model, batch)
            best = np.full(len(inside), -1)
            best[inside] = chances.argmax(axis=1)
            names = pa.array([*model.languages, None], pa.string()).take(pa.array(best % (len(model.languages) + 1)))
            yield pa.ListArray.from_arrays(pa.array(found.ends), names)

    return labelled(text)


def document_languages(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Learn from three quarters of the labelled documents, by a checksum of the id, and predict all of them."""
    held_out = F.crc32(F.col(id_col).cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out), id_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       predict_language(F.col("text"), model)) \
        .select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))
