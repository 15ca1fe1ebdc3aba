"""Near-duplicates by SimHash, with candidates pruned by chains of segments on a ring.

A fingerprint holds one bit for each of 64 votes over the hashes of a text's
word shingles; similar texts differ in few bits. Cut two fingerprints that
differ in at most ``k`` bits into 8 segments on a ring. Then from some segment
on, every chain of consecutive segments stays within its proportional budget:
``l`` segments differ in at most ``l * k / 8`` bits (the pigeonring
principle). With ``k = 3`` such a chain of five begins with two equal segments
and has two more among the next three, 32 equal bits in all.

So each distinct fingerprint is filed under its possible 32-bit parts, and
only those filed together can be near. They become candidates if their whole
chain keeps its budgets, and links if all bits do. A part shared by more than
:data:`MOST_PAIRED` fingerprints isn't expanded into pairs: its members are
filed again under longer parts, until those filed together are few or all
within ``k`` bits of each other, when links to one of them are enough. Copies
with equal fingerprints are never compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once
from funnelkit.llm.common import join_by_key, write_and_reread
from funnelkit.operators.graph import connected_components

SEGMENTS, WIDTH, CHAIN = 8, 8, 5
MOST_PAIRED = 64
ALL = (1 << 64) - 1
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint_text(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text; 0 if it has no word. A text of fewer words than a shingle is one shingle."""
    from xxhash import xxh64_intdigest
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(" ".join(p), 42) for p in parts], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # a very long text needs no more memory than others
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint_text` of each whole text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint_text(x.as_py(), shingle) for x in batch], np.uint64).view(np.int64))

    return made(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _first_parts(max_bits: int) -> list[tuple[int, int]]:
    """``(start, mask)``: the bits that are equal if a chain from ``start`` keeps its budgets."""
    budget = [(n * max_bits) // SEGMENTS for n in range(CHAIN + 1)]
    parts = []
    for start in range(SEGMENTS):
        for differ in combinations(range(CHAIN), budget[CHAIN]):
            if all(sum(d < n for d in differ) <= budget[n] for n in range(CHAIN)):
                equal = [(start + s) % SEGMENTS for s in range(CHAIN) if s not in differ]
                parts.append((start, sum(0xFF << (64 - WIDTH * (s + 1)) for s in equal)))
    return parts


def _longer_parts(mask: int, max_bits: int) -> list[int]:
    """Masks with more equal bits, one of which holds for any two values that differ in ``max_bits`` others at most."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    n = min(2 * max_bits, len(free))
    groups = [sum(free[i::n]) for i in range(n)]
    return [mask | sum(equal) for equal in combinations(groups, n - max_bits)]


def _within_budgets(x: Column, start: Column, max_bits: int) -> Column:
    """Whether the differing bits ``x`` keep the budget of every chain from segment ``start``, the full ring last."""
    turned = F.call_function("shiftleft", x, start * WIDTH).bitwiseOR(
        F.when(start > 0, F.call_function("shiftrightunsigned", x, 64 - start * WIDTH)).otherwise(F.lit(0)))
    chains = [F.bit_count(F.shiftrightunsigned(turned, 64 - WIDTH * n)) <= n * max_bits // SEGMENTS for n in range(1, SEGMENTS)]
    return reduce(lambda a, b: a & b, [*chains, F.bit_count(x) <= max_bits])


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that join all values of the distinct column ``fp`` which differ in at most ``max_bits`` bits.

    Any two such values are linked directly or through others that are
    within the distance of both.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be between 1 and 7")
    parts = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(_signed(m)).alias("mask")) for s, m in _first_parts(max_bits)])
    filed = prints.select("fp", F.inline(parts))
    links = []
    while True:
        filed = filed.withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
        place = ["start", "mask", "part"]
        groups = filed.groupBy(*place).agg(
            F.count("*").alias("n"), F.min("fp").alias("least"),
            F.bit_count(F.bit_or("fp").bitwiseXOR(F.bit_and("fp"))).alias("spread")).where("n > 1")
        shared = checkpoint_once(filed.join(groups, place))
        links.append(shared.where((F.col("spread") <= max_bits) & (F.col("fp") != F.col("least")))
                     .select(F.col("least").alias("a"), F.col("fp").alias("b")))
        wide = shared.where(F.col("spread") > max_bits)
        few = wide.where(F.col("n") <= MOST_PAIRED)
        links.append(few.select(*place, F.col("fp").alias("a")).join(few.select(*place, F.col("fp").alias("b")), place)
                     .where("a < b").where(_within_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("start"), max_bits))
                     .select("a", "b"))
        many = wide.where(F.col("n") > MOST_PAIRED)
        masks = [r["mask"] for r in many.select("mask").distinct().collect()]  # bounded by the number of parts
        if not masks:
            return reduce(DataFrame.union, links).distinct()
        longer = prints.sparkSession.createDataFrame(
            [(m, _signed(x)) for m in masks for x in _longer_parts(m & ALL, max_bits)], "mask long, longer long")
        filed = many.join(longer, "mask").select("fp", "start", F.col("longer").alias("mask")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` of each document.

    Documents belong together if a chain of links joins their fingerprints;
    ``component_id`` is the smallest id among them, whatever its type. Texts
    without a word share the fingerprint 0. Ids may repeat; a null id is never
    a component's while another document has one.
    """
    marked, _ = write_and_reread(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fp")),
                                 "fingerprints")
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    joined = checkpoint_once(connected_components(link_fingerprints(marked.select("fp").distinct(), max_bits)))
    firsts = joined.join(prints.drop("n"), F.col("vertex") == F.col("fp")).groupBy("component") \
        .agg(F.min("first_id").alias("joint_id"), F.count("*").alias("n"))
    joint = join_by_key(joined, firsts, "component").select(F.col("vertex").alias("fp"), "joint_id")
    ids = checkpoint_once(prints.join(joint, "fp", "left").select("fp", "n", F.coalesce("joint_id", "first_id").alias("component_id")))
    return join_by_key(marked, ids, "fp").select("doc_id", "fp", "component_id")
