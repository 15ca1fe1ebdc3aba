"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a row of symbols, at first its characters. All adjacent pairs that
form a piece wait in an agenda ordered by score, the leftmost first among
equals; the best is merged, which adds the pairs that it now forms with its
neighbours, until none is left. Characters outside the vocabulary become
their UTF-8 bytes.

No piece continues over the start of a word, so words are merged apart, each
distinct word of a batch once. The result is compared with the sentencepiece
library's; where they differ, the library's ids are used and a warning says so.
"""

from __future__ import annotations

import math
import re
import struct
import warnings
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.llm.common import batch_words, in_runs, joined_by_text

SPACE = "▁"  # stands for a space inside pieces


class MergeEncoder:
    """Encode texts with the serialized ``model`` of a merge-type vocabulary with byte fallback."""

    spaced = re.compile(" ( *[^ ]*)")

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.order = {lib.id_to_piece(i): -lib.get_score(i) for i in plain}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(lib.is_byte, self.bytes)) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) \
                or lib.encode("a  b ") != [i for w in ("a", " b", "") for i in self.merge(w)]:
            raise ValueError("the model must have byte fallback, pieces within words, and keep all spaces")

    def merge(self, word: str) -> list[int]:
        """Ids of a space followed by ``word``."""
        symbols = list(SPACE + word.replace(" ", SPACE))
        (self._merge_few if len(symbols) <= 64 else self._merge_many)(symbols)
        ids, out = self.ids, []
        for s in symbols:
            if s in ids:
                out.append(ids[s])
            elif s:
                out.extend(self.bytes[b] for b in s.encode())
        return out

    def _merge_few(self, symbols: list[str]) -> None:
        """The agenda as a list with an entry for each pair in place; quickest for ordinary words."""
        order, never = self.order.get, math.inf
        agenda = [order(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            del agenda[i]
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            if i < len(agenda):
                agenda[i] = order(pair + symbols[i + 1], never)
            if i:
                agenda[i - 1] = order(symbols[i - 1] + pair, never)

    def _merge_many(self, symbols: list[str]) -> None:
        """The agenda as a heap, for long runs without a space; merged symbols leave an empty one behind."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        order = self.order
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= len(symbols) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < len(symbols):
                before[k] = i
                if (wider := pair + symbols[k]) in order:
                    heappush(agenda, (order[wider], i, wider))
            if (h := before[i]) >= 0 and (wider := symbols[h] + pair) in order:
                heappush(agenda, (order[wider], h, wider))

    def checked(self, words: list[str]) -> list[bytes]:
        """Merged ids of each word after a space, held against the library's."""
        out = []
        for i in range(0, len(words), 20_000):
            run = words[i:i + 20_000]
            for word, theirs in zip(run, self.library.encode(run, num_threads=1)):
                own = self.merge(word)
                if own != theirs and word:  # the library gives an empty text no ids, a last space has one
                    warnings.warn(f"merging {word!r} gave {own}, the sentencepiece library {theirs}")
                    own = theirs
                out.append(struct.pack(f"<{len(own)}i", *own))
        return out

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        words, codes, ends = batch_words(pc.split_pattern(texts, " "))
        codes, values = codes.copy(), self.checked(words)
        apart = pc.or_(pc.match_substring_regex(texts, "^ |  "), pc.equal(texts, ""))  # spaces in a row belong together
        for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)):
            text = texts[i].as_py()
            codes[ends[i]:ends[i + 1]] = len(values)
            values.append(b"")
            if text:
                codes[ends[i]] = len(values)
                values.append(b"".join(self.checked(self.spaced.findall(" " + text))))
        return joined_by_text(values, codes, ends)


@lru_cache(maxsize=1)
def merge_encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def _id_lists(model: bytes, texts: pa.Array) -> pa.ListArray:
    found = merge_encoder(model).encode(texts)
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int32, len(found) + 1) // 4
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, data]))


def _texts(model: bytes, ids: pa.ListArray) -> pa.StringArray:
    library = merge_encoder(model).library
    ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
    return pa.array([library.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])], pa.string())


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each whole text, without begin or end ids; an empty array for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_runs(batch, lambda texts: _id_lists(model, texts))

    return encoded(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of each array of piece ids, by the library; empty for null or no ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _texts(model, batch)

    return decoded(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``ids`` as :func:`encode_pieces` gives them and the ``text`` that they decode to, in one pass."""

    def both(texts: pa.Array) -> pa.StructArray:
        ids = _id_lists(model, texts)
        return pa.StructArray.from_arrays([ids, _texts(model, ids)], ["ids", "text"])

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def done(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_runs(batch, both)

    return done(text)
