"""Token counts of greedy word pieces by a linear longest-match automaton.

Greedy word pieces take the longest vocabulary entry that starts a word, then
the longest that continues it, and so on. The usual search tries each length
again after every piece. Here the vocabulary is a trie whose nodes know where
to go when no child fits: the pieces that are settled at that point are
popped, and matching goes on at the node for the rest. Only the number of
popped pieces is stored, so one pass over the letters gives the count and no
piece is ever built. A word that the vocabulary can't spell counts as one
(unknown) token.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.llm.common import batch_words

#: Runs of letters and digits are words; each other visible character is a word of its own.
WORD = re.compile(r"\w+|[^\w\s]")


class LongestMatch:
    """Counts word pieces; ``first`` are the pieces that start a word, ``later`` those that continue one."""

    def __init__(self, first: frozenset[str], later: frozenset[str]):
        self.child: list[dict[str, int]] = [{}, {}]  # node 0: start of a word; node 1: start of a later piece
        final = set()
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    node = self._grow(node, letter)
                if piece:
                    final.add(node)
        self.fail: list[int | None] = [None] * len(self.child)
        self.popped = [0] * len(self.child)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in self.child[parent].items():
                queue.append(node)
                if node in final:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                back, n = self.fail[parent], self.popped[parent]
                while back is not None and letter not in self.child[back]:
                    n += self.popped[back]
                    back = self.fail[back]
                if back is not None:
                    self.fail[node], self.popped[node] = self.child[back][letter], n

    def _grow(self, node: int, letter: str) -> int:
        if letter not in self.child[node]:
            self.child[node][letter] = len(self.child)
            self.child.append({})
        return self.child[node][letter]

    def count(self, word: str) -> int:
        """Number of greedy pieces of ``word``; 1 if it can't be spelled."""
        node, n = 0, 0
        for letter in word:
            while letter not in self.child[node]:
                n += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return 1
            node = self.child[node][letter]
        while node > 1:
            n += self.popped[node]
            node = self.fail[node]
            if node is None:
                return 1
        return n


def pieces_of_model(model: bytes) -> tuple[frozenset[str], frozenset[str]]:
    """Word pieces from a sentencepiece vocabulary: pieces after a space start words, the others continue them.

    Single characters may do either, as is usual for word-piece vocabularies.
    """
    import sentencepiece
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())
              if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
    later = frozenset(p for p in pieces if "▁" not in p)
    return frozenset(p[1:] for p in pieces if p[0] == "▁" and "▁" not in p[1:]) - {""} | {p for p in later if len(p) == 1}, later


@lru_cache(maxsize=1)
def _longest_match(first: frozenset[str], later: frozenset[str]) -> LongestMatch:
    return LongestMatch(first, later)


def count_word_pieces(text: Column, first: frozenset[str], later: frozenset[str]) -> Column:
    """Number of word pieces of each whole text; 0 for a null or empty text."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = _longest_match(first, later)
        for batch in batches:
            words, codes, ends = batch_words(pc.utf8_split_whitespace(batch.fill_null("")))
            counts = np.array([sum(map(match.count, WORD.findall(w))) for w in words], np.int64)
            yield pa.array(np.add.reduceat(counts[codes], ends[:-1]))  # every text has a word, if an empty one

    return counted(text)
