"""Token-id files: documents stored as canonical Huffman codes in document order.

Layout of a token-file folder, written and committed by Spark:

* ``codebook/``: one row per used id with its code length. Canonical codes
  follow from the lengths alone, so nothing else is stored.
* ``tokens/``: one row per document in ascending id order, one file per range
  of ids. ``payload`` is a block that decodes without any other block;
  ``checkpoints`` holds the bit offset of every 512th id (unsigned 32-bit,
  little-endian), so decoding can begin at any of them. ``start`` counts the
  ids of all documents before this one.

Code lengths come from the counts of all ids in the corpus and are limited to
16 bits, so one table of 65,536 entries decodes any code in a single look-up.
A batch is decoded in lanes, one per checkpoint, that advance together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.common import coded_words, in_runs, joined_by_text, new_folder, remove, write_and_reread

MAX_BITS = 16
CHECKPOINT_EVERY = 512


# --- Tokenizing -------------------------------------------------------------

class TextEncoder:
    """Ids of whole texts, as the tokenizers library gives them, with its work done once per distinct word of a batch.

    A byte-level tokenizer splits a text by a pattern before it merges bytes.
    That pattern always splits before a space unless white space stands on
    both sides of it, so texts without such spaces are encoded word by word.
    Any other text, and any other kind of tokenizer, goes to the library whole.
    """

    blank = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec["added_tokens"]))
        vocab = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocab.values()) < 1 << 16 else "<u4")
        self.opens_word = np.zeros(max(vocab.values()) + 1, bool)
        self.opens_word[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
        # Byte-level vocabularies write each byte as a character: itself if visible, else one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        self.known = pa.array([], pa.string()), pa.array([], pa.binary())
        self.marks = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in ".,;:!?"} | {"": []}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def known_after_space(self, words: pa.StringArray) -> pa.BinaryArray:
        """:meth:`after_space`, with the words of the run of texts before looked up."""
        place = pc.index_in(words, value_set=self.known[0])
        new = place.is_null()
        found = pa.array(self.after_space(words.filter(new).to_pylist()), pa.binary())
        place = place.fill_null(0).to_numpy().copy()
        place[new.to_numpy(zero_copy_only=False)] = len(self.known[1]) + np.arange(len(found))
        self.known = words, pa.concat_arrays([self.known[1], found]).take(pa.array(place))
        return self.known[1]

    def after_space(self, words: list[str]) -> list[bytes]:
        """Ids of a space and each word. Plain words, and a mark after them, go straight to the model; others in long runs."""
        out: list[bytes | None] = [None] * len(words)
        model, marks = self.tokenizer.model, self.marks
        plain, ids, ends = [], [], [0]
        for i, word in enumerate(words):
            mark = word[-1:] if word[-1:] in marks else ""
            if mark:
                word = word[:-1]
            if word.isalpha():
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                ids += [token.id for token in model.tokenize("Ġ" + word)] + marks[mark]
                plain.append(i)
                ends.append(len(ids))
        self._cut(np.array(ids, self.dtype), ends, plain, out)
        rest = [i for i, w in enumerate(words) if out[i] is None and w and not w[-1].isspace()]
        runs = [rest[i:i + 500] for i in range(0, len(rest), 500)]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast([" " + " ".join(words[i] for i in r) for r in runs],
                                                                     add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            starts = np.flatnonzero(self.opens_word[ids]).tolist()  # only the ids after a space hold one
            if len(starts) == len(run):
                self._cut(ids, [*starts, len(ids)], run, out)
        return [self.whole(" " + w) if x is None else x for w, x in zip(words, out)]

    def _cut(self, ids: np.ndarray, ends: list[int], places: list[int], out: list) -> None:
        data, size = ids.tobytes(), self.dtype.itemsize
        for place, a, b in zip(places, ends, ends[1:]):
            out[place] = data[a * size:b * size]

    def encode(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """Ids of each text and ``end_id``; a null text is an empty one."""
        texts, end = texts.fill_null(""), self.dtype.type(end_id).tobytes()
        if not self.by_word:
            return pa.array([self.whole(t) + end for t in texts.to_pylist()], pa.binary())
        # One more word at the end of each text makes room for the end id.
        words, codes, ends = coded_words(pc.split_pattern(pc.binary_join_element_wise(texts, "", " "), " "))
        codes, first, n = codes.copy(), ends[:-1], len(words)
        others = [end, *map(self.whole, words.take(pa.array(codes[first])).to_pylist())]
        codes[ends[1:] - 1] = n
        codes[first] = n + 1 + np.arange(len(first))
        for i in np.flatnonzero(pc.match_substring_regex(texts, f"{self.blank} {self.blank}").to_numpy(zero_copy_only=False)):
            others[1 + i] = self.whole(texts[i].as_py())
            codes[first[i] + 1:ends[i + 1] - 1] = n + len(others)
        values = pa.concat_arrays([self.known_after_space(words), pa.array([*others, b""], pa.binary())])
        return joined_by_text(values, codes, ends)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    return TextEncoder(tokenizer_json)


def token_ids(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Ids of each whole text followed by ``end_id``, as little-endian bytes; a null text is an empty one."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_runs(batch, lambda texts: text_encoder(tokenizer_json).encode(texts, end_id), 5000)

    return ids(text)


# --- Huffman codes ----------------------------------------------------------

def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of the shortest prefix code with no code over ``max_bits`` (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids need codes of more than {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, single = np.empty(0), []
    for _ in range(max_bits):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        single.append(rank < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(single):
        taken = int(is_leaf[:take].sum())
        lengths[:taken] += 1
        take = 2 * (take - taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` (ascending) with the given lengths, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        width = 1 << (MAX_BITS - lengths[order])  # share of the decoding table that each code fills
        first = np.cumsum(width) - width
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.lengths[ids] = lengths
        self.codes[ids[order]] = first >> (MAX_BITS - lengths[order])
        self.table = np.zeros(1 << MAX_BITS, np.int64)
        self.table[:width.sum()] = np.repeat(ids[order] << 5 | lengths[order], width)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints of each document; ``ids`` joins the documents, ``sizes`` has their id counts."""
        length = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        first = np.cumsum(sizes) - sizes
        bits = ends[first + sizes] - ends[first]
        at = np.cumsum((bits + 7) // 8) - (bits + 7) // 8  # each document begins at a whole byte
        place = ends[:-1] + np.repeat(8 * at - ends[first], sizes)
        # Each code is set in the 64 bits that begin at its 32-bit word; codes of one word are combined first.
        word = place >> 5
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        shifted = self.codes[ids] << (64 - (place & 31) - length).view(np.uint64)
        pair = np.bitwise_or.reduceat(shifted, begins)
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[begins]] = pair >> 32
        out[word[begins] + 1] |= pair & 0xFFFFFFFF
        data = out.astype(">u4").tobytes()
        payloads = [data[a:a + (b + 7) // 8] for a, b in zip(at.tolist(), bits.tolist())]
        marks = [(place[f:f + n:CHECKPOINT_EVERY] - 8 * a).astype("<u4").tobytes()
                 for f, n, a in zip(first.tolist(), sizes.tolist(), at.tolist())]
        return payloads, marks

    def decode(self, payloads: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """All ids of the documents, joined."""
        data = np.frombuffer(b"".join(payloads) + bytes(4), np.uint8).astype(np.uint32)
        window = data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]
        at = 8 * (np.cumsum([0] + [len(p) for p in payloads])[:-1])
        lanes = np.array([len(m) // 4 for m in marks])
        index = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        bit = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(at, lanes)
        target = np.repeat(np.cumsum(sizes) - sizes, lanes) + CHECKPOINT_EVERY * index
        left = np.minimum(np.repeat(sizes, lanes) - CHECKPOINT_EVERY * index, CHECKPOINT_EVERY)
        order = np.argsort(-left, kind="stable")
        bit, target, left = bit[order], target[order], left[order]
        ids = np.empty(int(sizes.sum()), np.uint32)
        live = np.searchsorted(-left, -np.arange(CHECKPOINT_EVERY), side="left")  # lanes with more than t ids
        for t in range(int(left.max(initial=0))):
            k = live[t]
            here = bit[:k]
            entry = self.table[window[here >> 3] >> (8 - (here & 7)) & 0xFFFF]
            ids[target[:k] + t] = entry >> 5
            here += entry & 31
        return ids


def _joined(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), dtype), np.array([len(p) for p in parts]) // np.dtype(dtype).itemsize


# --- Files ------------------------------------------------------------------

def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write them to ``path`` as token files in ascending order of an integer id.

    Every row becomes one document. A null text counts as empty and holds
    ``end_id`` alone; a null id comes first; rows with equal ids stay apart,
    the shorter first. No rows give an empty folder that reads as no documents.
    """
    spark = docs.sparkSession
    dtype = text_encoder(tokenizer_json).dtype
    raw, raw_path = write_and_reread(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        token_ids(F.col(text_col), tokenizer_json, end_id).alias("ids")), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            got = np.bincount(_joined(batch.column(0), dtype)[0])
            total = np.pad(total, (0, max(0, len(got) - len(total))))
            total[:len(got)] += got
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # At most one row for each entry of the vocabulary.
    counts = raw.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id int, bits int") \
        .coalesce(1).write.parquet(f"{path}/codebook")
    book = Codebook(ids, lengths)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(raw.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts))

    def id_range(doc_id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, doc_id.fill_null(-2**63).to_numpy(zero_copy_only=False), side="right"), pa.int32())

    totals = dict(raw.groupBy(F.arrow_udf(id_range, "int")("doc_id")).agg(F.sum(F.octet_length("ids") / dtype.itemsize).cast("long")).collect())
    before = np.cumsum([0] + [totals.get(p, 0) for p in range(parts)])

    @F.arrow_udf("struct<part: int, n_tokens: long, payload: binary, checkpoints: binary>")
    def coded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for doc_id, batch in batches:
            sizes = np.array([len(x) // dtype.itemsize for x in batch.to_pylist()])
            runs = np.flatnonzero(np.diff(np.cumsum(sizes) // 200_000, prepend=-1)).tolist()  # small arrays stay in cache
            payloads, marks = [], []
            for a, b in zip(runs, [*runs[1:], len(sizes)]):
                found = book.encode(*_joined(batch[a:b], dtype))
                payloads += found[0]
                marks += found[1]
            yield pa.StructArray.from_arrays(
                [id_range(doc_id), pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary()), pa.array(marks, pa.binary())],
                ["part", "n_tokens", "payload", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive in order of part and document; replace the part by the count of ids before the row."""
        seen: dict[int, int] = {}
        for batch in batches:
            start = []
            for part, n in zip(batch.column("part").to_pylist(), batch.column("n_tokens").to_pylist()):
                start.append(seen.setdefault(part, int(before[part])))
                seen[part] += n
            yield batch.set_column(batch.schema.get_field_index("part"), "start", pa.array(start, pa.int64()))

    (raw.select("doc_id", coded("doc_id", "ids").alias("c")).select("c.part", "doc_id", "c.n_tokens", "c.payload", "c.checkpoints")
     .repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "n_tokens", "payload")
     .mapInArrow(number, "start long, doc_id long, n_tokens long, payload binary, checkpoints binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/tokens"))
    remove(spark, raw_path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token-file folder: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit, little-endian)."""
    rows = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()  # bounded by the vocabulary
    book = Codebook(rows["id"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for payload, marks, sizes in batches:
            sizes = sizes.to_numpy(zero_copy_only=False)
            data = book.decode(payload.to_pylist(), marks.to_pylist(), sizes).astype("<u4").tobytes()
            ends = np.cumsum(4 * sizes).tolist()
            yield pa.array([data[a:b] for a, b in zip([0] + ends, ends)], pa.binary())

    return spark.read.parquet(f"{path}/tokens").select(
        "doc_id", "start", "n_tokens", decoded("payload", "checkpoints", "n_tokens").alias("ids"))


def token_file_digest(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write ``docs`` as token files and describe each document as read back from them."""
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
