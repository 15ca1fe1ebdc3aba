import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import pieces, token_files, wordpieces


def test_token_files_return_the_library_ids(spark, make_docs, vocabulary, odd_texts):
    from tokenizers import Tokenizer
    spec = vocabulary("byte_bpe_50k.json").decode()
    found = {r["doc_id"]: r for r in token_files.token_file_digest(make_docs(odd_texts), spec).collect()}
    ids = [t.ids + [0] for t in Tokenizer.from_str(spec).encode_batch([t or "" for t in odd_texts], add_special_tokens=False)]
    starts = [0, *accumulate(map(len, ids))]
    for i, want in enumerate(ids):
        assert (found[i]["start"], found[i]["n_tokens"]) == (starts[i], len(want))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())


def test_token_files_of_no_documents(make_docs, vocabulary):
    assert token_files.token_file_digest(make_docs(["a"]).where("false"), vocabulary("byte_bpe_50k.json").decode()).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 300, 40_000])
def test_codes_round_trip(n):
    rng = np.random.default_rng(n)
    counts = (rng.pareto(0.5, n) * 10 + 1).astype(np.int64)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MAX_BITS and (2.0 ** -lengths).sum() <= 1
    names = np.sort(rng.choice(10 * n, n, replace=False))
    ids, sizes = rng.choice(names, 5000), np.array([1, 511, 512, 513, 1024, 2439])
    book = token_files.Codebook(names, lengths)
    assert (book.decode(*book.encode(ids, sizes), sizes) == ids).all()


def test_code_lengths_are_optimal_where_the_limit_does_not_bind():
    assert sorted(token_files.code_lengths(np.array([45, 13, 12, 16, 9, 5]))) == [1, 3, 3, 3, 4, 4]
    assert sorted(token_files.code_lengths(np.array([1, 1, 2, 4, 8]), max_bits=3)) == [1, 3, 3, 3, 3]


def test_pieces_equal_the_library(make_docs, vocabulary, odd_texts):
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = make_docs(odd_texts).select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("own"),
                                      pieces.encode_and_decode(F.col("text"), model).alias("both"))
    for r in ids.withColumn("decoded", pieces.decode_pieces(F.col("own"), model)).collect():
        want = library.encode(odd_texts[r["doc_id"]] or "")
        assert r["own"] == r["both"]["ids"] == want
        assert r["decoded"] == r["both"]["text"] == (library.decode(want) if want else "")


def greedy(word, first, later):
    at, n, pieces_ = 0, 0, first
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces_), None)
        if end is None:
            return 1
        at, n, pieces_ = end, n + 1, later
    return n


def test_longest_match_counts_like_a_greedy_search():
    rng = np.random.default_rng(3)
    word = lambda most: "".join(rng.choice(list("abc"), rng.integers(1, most)))
    for _ in range(30):
        first, later = frozenset(word(6) for _ in range(12)), frozenset(word(6) for _ in range(12))
        match = wordpieces.LongestMatch(first, later)
        assert all(match.count(w) == greedy(w, first, later) for w in {word(14) for _ in range(200)})


def test_word_piece_counts_of_texts(make_docs):
    first, later = frozenset({"the", "end", "a", "b", "."}), frozenset({"d", "b"})
    got = [r[0] for r in make_docs([None, "", "the endd. ab", "zz the", "the"]).orderBy("doc_id")
           .select(wordpieces.count_word_pieces(F.col("text"), first, later)).collect()]
    assert got == [0, 0, 6, 2, 1]
