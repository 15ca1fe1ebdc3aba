import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import cleaning, contamination, languages, pseudonyms, shards, simhash, urls


def components(prints, most):
    """Smallest index reachable from each by links of at most ``most`` bits, by brute force."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= most)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    return label


def simhash_of(text):
    """Count the votes for each bit one by one."""
    from xxhash import xxh64
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [words[i:i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxh64(" ".join(p).encode(), 42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_texts(make_docs, odd_texts):
    got = simhash.near_duplicates(make_docs(odd_texts, first_id=5)).orderBy("doc_id").collect()
    prints = [simhash_of(t) for t in odd_texts]
    assert [r["fp"] % 2**64 for r in got] == prints
    assert [r["component_id"] - 5 for r in got] == components(prints, 3)


@pytest.mark.parametrize("most_paired", [1, 64])
def test_links_join_all_near_fingerprints(spark, monkeypatch, most_paired):
    """Random values, chains of small changes and a dense cluster whose members all share long parts."""
    monkeypatch.setattr(simhash, "MOST_PAIRED", most_paired)
    rng = np.random.default_rng(1)
    flip = lambda x, n: x ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
    prints = {int(x) for x in rng.integers(0, 2**64, 40, np.uint64)}
    for start in list(prints)[:15]:
        for _ in range(4):
            prints.add(start := flip(start, int(rng.integers(1, 5))))
    dense = int(rng.integers(0, 2**64, dtype=np.uint64))
    prints = sorted(prints | {dense ^ int(x) << 20 for x in rng.integers(0, 1 << 10, 60)})
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fp long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.link_fingerprints(frame).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert [label[p] for p in prints] == [prints[i] for i in components(prints, 3)]


def test_shards_balance_and_only_the_new_one_takes(spark, make_docs):
    docs = make_docs(["ab", None, "é"] * 1000)
    rows = shards.shard_documents(docs, 8).collect()
    assert len(rows) == 3000 and {r["size"] for r in rows} == {3, 1}
    by_shard = Counter(r["shard"] for r in rows)
    assert sorted(by_shard) == list(range(8)) and max(by_shard.values()) < 1.3 * min(by_shard.values())
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in by_shard.items())
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert 200 < len(moved) < 480 and {r["grown_shard"] for r in moved} == {8}


def test_weights_and_repeated_keys(spark):
    keys = spark.range(4000).select(F.when(F.col("id") % 4 > 0, F.col("id")).alias("k"))
    rows = shards.assign_shards(keys, "k", [1, 3], [1, 3]).collect()
    assert len({r["shard"] for r in rows if r["k"] is None}) == 1
    assert 2.4 < sum(r["shard"] == 1 and r["k"] is not None for r in rows) / sum(r["shard"] == 0 and r["k"] is not None for r in rows) < 3.8
    assert len({(r["shard"], r["slot"]) for r in rows}) == 4000
    with pytest.raises(ValueError):
        shards.rendezvous_shard(F.col("k"), [1, 0])


@pytest.mark.parametrize("end, start", [("\r", ""), ("\t", "\t"), ("\x0b", " \x0c"), ("  ", "")])
def test_white_space_around_lines_changes_no_verdict(make_docs, end, start):
    fragments = [" ".join(f"{c}{i}" for c in "abcdefgh") for i in range(20)]  # eight words each
    prose = [x + "." for x in fragments]
    rows = cleaning.judge_documents(make_docs(["\n".join(start + x + end for x in lines) for lines in (fragments, prose)])).orderBy("doc_id")
    assert [r["kept"] for r in rows.collect()] == [False, True]


def test_cleaning_measures_and_verdicts(make_docs, odd_texts):
    prose = "\n".join(f"This is sentence number {i} of a plain and simple article." for i in range(9))
    menu = "Home | News | Sport\nAbout us\nAccept cookies to go on.\n"
    texts = [*odd_texts, menu + prose, menu * 30 + prose, prose + "\n" + prose]
    for r in cleaning.judge_documents(make_docs(texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_dup_lines"], r["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])
        if r["doc_id"] == len(odd_texts):
            assert r["clean_text"] == prose


def test_long_lines_strewn_with_symbols_fail(make_docs):
    """The junk is made up for the test."""
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    junk = [" ".join(w + ("###", "$$$", "%%%")[i % 3] for i, w in enumerate(words)) + " end.",
            " ".join(w + "#" for w in words), " ".join(w + "***," for w in words), " ".join("$$$" + w for w in words)]
    prose = [" ".join(words) + " rose by 5% to $40 at AT&T.", " ".join(f"{w} {i}%" for i, w in enumerate(words)) + "."]
    rows = cleaning.judge_documents(make_docs([*junk, *prose, junk[0][:99] + "\n" + prose[0]])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [False] * 4 + [True] * 3
    assert rows[-1]["clean_text"] == prose[0]


def test_edited_copies_of_a_benchmark_item_are_found(spark, make_docs):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 6))
    item = [word() for _ in range(30)]
    fill = lambda n: [word() for _ in range(n)]
    edited = [w if i % 8 else word() for i, w in enumerate(item)]
    texts = [" ".join(fill(50) + item + fill(50)), " ".join(fill(9) + edited + fill(9)), " ".join(w.upper() + "," for w in item),
             " ".join(fill(90)), " ".join(item[:12] + fill(90)), None, "", " ".join(item[:15] + ["-", "extra"] + item[15:])]
    benchmark = spark.createDataFrame([(4, " ".join(item)), (5, None), (6, ""), (7, "extra")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in contamination.contaminated(make_docs(texts), benchmark).collect()}
    assert set(got) == {(0, 4), (1, 4), (2, 4), (7, 4)} and got[0, 4] == got[2, 4] == 1
    assert contamination.contaminated(make_docs(texts), benchmark.where("false")).count() == 0
    assert contamination.contaminated(make_docs(texts).where("false"), benchmark).count() == 0


def test_benchmark_items_without_spaces_and_of_few_words(spark, make_docs, monkeypatch):
    """The texts are made up for the test."""
    han, thai = "春天的花园里有很多红色的花和绿色的树", "แมวดำนอนอยู่บนหลังคาบ้านเก่า"
    texts = ["前言。" + han + "。后记", "一个完全不同的句子在这里没有花", "x " + thai + " y", "the rarest zyzzyva", "the " * 3_000_000, "plain words only"]
    items = spark.createDataFrame([(1, han), (2, thai), (3, "Zyzzyva"), (4, "the")], "item_id long, text string")
    search = lambda: sorted((r["doc_id"], r["item_id"]) for r in contamination.contaminated(make_docs(texts), items).collect())
    assert search() == [(0, 1), (2, 2), (3, 3)]
    monkeypatch.setattr(contamination, "MOST_BYTES", 50)  # in parts
    assert search() == [(0, 1), (2, 2), (3, 3)]


def test_alignment_equals_a_full_table():
    rng = np.random.default_rng(8)
    for _ in range(200):
        item, passage = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(1, 12))
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, a in enumerate(item):
            for j, b in enumerate(passage):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a == b else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert contamination.align(item, passage) == table.max() / (2 * len(item))


def test_pseudonyms_keep_the_format_and_can_be_undone(make_docs):
    # Made up for the test; none belongs to anyone.
    text = ("Ann a.b7@mail.example.com called +1 (212) 555-0100 on 2024-02-29 and 12/25/2020 from 10.0.0.7, card 4111 1111 1111 1111; "
            "not 4111 1111 1111 1112, 300.1.1.1, 31/02/2020 or 000-12-3456. Again: 212-555-0100, 123-45-6789, +44 20 7946 0958.")
    docs = make_docs([text, None, "", "nothing here", text])
    new = docs.select("doc_id", pseudonyms.pseudonymize(F.col("text"), b"key").alias("text"))
    got = [r["text"] for r in new.orderBy("doc_id").collect()]
    assert got[1:4] == [None, "", "nothing here"] and got[0] == got[4] != text
    assert re.sub("[a-z]", "x", re.sub(r"\d+", "0", got[0])) == re.sub("[a-z]", "x", re.sub(r"\d+", "0", text))
    for value in ("a.b7@", "(212) 555-0100", "212-555-0100", "2024-02-29", "12/25/2020", "10.0.0.7", "4111 1111 1111 1111", "123-45-6789", "7946 0958"):
        assert value not in got[0]
    assert all(v in got[0] for v in ("4111 1111 1111 1112", "300.1.1.1", "31/02/2020", "000-12-3456"))
    phone = re.search(r"\((\d{3})\) (\d{3}-\d{4})", got[0])
    assert f"{phone[1]}-{phone[2]}" in got[0].split("Again")[1]
    assert [r["text"] for r in new.select("doc_id", pseudonyms.restore(F.col("text"), b"key").alias("text")).orderBy("doc_id").collect()][0] == text


def test_dates_are_linked_in_all_layouts_and_can_be_undone():
    new, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", back=True)
    for n in range(0, pseudonyms.DAYS, 37):
        day = pseudonyms.FIRST_DAY + pseudonyms.timedelta(n)
        first, second = (day.month, day.day) if day.day > 12 else (day.day, day.month)  # month first where only that can be
        layouts = [day.isoformat(), f"{first:02d}/{second:02d}/{day.year}", f"{first}/{second}/{day.year}", f"{day.day}.{day.month}.{day.year}"]
        got = [new.replace(f"on {x}.")[3:-1] for x in layouts]
        assert [back.replace(f"on {x}.")[3:-1] for x in got] == layouts and list(map(len, got)) == list(map(len, layouts))
        as_day = pseudonyms.date.fromisoformat(got[0])
        a, b, year = map(int, got[1].split("/"))
        assert {year, a, b} == {as_day.year, as_day.month, as_day.day} and got[3] == f"{as_day.day}.{as_day.month}.{as_day.year}"
        assert list(map(int, got[2].split("/"))) == [a, b, year]


def test_email_names_with_any_letters_change():
    """The addresses are made up for the test."""
    new, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", back=True)
    for name in ("rené.dupont", "éa", "иван7", "李小龙", "Øre-2"):
        got = new.replace(f"to {name}@mail.example.org!")
        assert name not in got and got.endswith("@mail.example.org!") and back.replace(got) == f"to {name}@mail.example.org!"
        assert len(got) == len(f"to {name}@mail.example.org!")


@pytest.mark.parametrize("number", ["+1 (017) 555-0100", "+1 212-155-0100", "+12125550100", "+442079460958", "+10175550100", "+44 2079460958",
                                    "+49 30 123456", "+353 1 234 5678", "+33 (0)1 23 45 67 89", "+1 (212) 555-0100"])
def test_phone_numbers_of_any_layout_change(number):
    """The numbers are made up for the test."""
    new, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", back=True)
    for text in (f"Call {number}.", f"{number} 5 times", f"({number}, 2024)", f"{number} 2024-02-29"):
        got = new.replace(text)
        assert number not in got and re.sub(r"\d", "0", got) == re.sub(r"\d", "0", text) and back.replace(got) == text
    digits = lambda x: re.sub(r"\D", "", x)
    code = next(c for c in ("1", "44", "49", "353", "33") if digits(number).startswith(c))
    assert digits(new.replace(number)).startswith(code)
    assert new.replace("+" + digits(number)) == "+" + digits(new.replace(number))


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_feistel_is_a_permutation(size):
    cipher = pseudonyms.Feistel(b"k")
    image = [cipher.permute("x", i, size) for i in range(size)]
    assert sorted(image) == list(range(size)) and [cipher.permute("x", i, size, back=True) for i in image] == list(range(size))


def test_marginals_equal_enumeration():
    from itertools import product
    rng = np.random.default_rng(4)
    sizes, change = np.array([3, 1, 5]), rng.normal(size=(2, 2))
    emission, got, at = rng.normal(size=(9, 2)), None, 0
    changes, expected = np.zeros((2, 2)), np.zeros((2, 2))
    got = languages.marginals(emission.copy(), sizes, change, changes)
    for n in sizes:
        total, pairs = 0, np.zeros((2, 2))
        want = np.zeros((n, 2))
        for path in product(range(2), repeat=int(n)):
            weight = np.exp(sum(emission[at + i, p] for i, p in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for i, p in enumerate(path):
                want[i, p] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
        expected += pairs / total
        assert np.allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True))
        at += n
    assert np.allclose(changes, expected)


def test_language_sample_is_bounded_and_texts_without_letters_have_none(spark, monkeypatch):
    """One id, or none, on every row; one text on most."""
    monkeypatch.setattr(languages, "SAMPLE_TEXTS", 20)
    seen = []
    monkeypatch.setattr(languages.LanguageModel, "fit", lambda model, samples: seen.append(samples) or model)
    rows = [(None if i % 2 else 7, f"text {i if i % 3 else 0} und so", "de" if i % 5 else "en") for i in range(3000)]
    languages.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 10 <= len(seen[0]) <= 80
    assert [languages.letters(w) for w in ("½", "²", "a1b", "café", "x_y", "٣")] == ["", "", "ab", "café", "xy", ""]


def test_languages_of_held_out_and_mixed_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    both = languages.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (both.lang_pred == both.lang).mean() > 0.95 and both.score.between(0, 1).all()
    model = languages.train_language_model(docs)
    ends = spark.createDataFrame([("the and of that with were der und nicht ist das ein 12",), (None,), ("12 -",)], "text string")
    words, none, number = (r[0] for r in ends.select(languages.word_languages(F.col("text"), model)).collect())
    assert words[:5] == ["en"] * 5 and words[-4:] == ["de"] * 3 + [None] and number == [None, None] and none == [None]
    assert [tuple(r[0]) for r in ends.offset(1).select(languages.predict_language(F.col("text"), model)).collect()] == [("und", 0.0)] * 2
    untaught = languages.train_language_model(docs.where("false"))
    assert ends.select(languages.predict_language(F.col("text"), untaught)["lang"]).distinct().collect()[0][0] == "und"


def test_urls(spark):
    block, allow = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
    cases = [("http://A.example.net/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("https://x.net/q#f", "x.net", "/q", "net/", "block"), ("http://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
             ("ftp://example.com/de/?", "example.com", "/de/", "example.com/de/", "block"), (None, "", "", None, "allow"),
             ("no mark", "", "", None, "allow"), ("http://www.casinowin.example.org/en/2", "www.casinowin.example.org", "/en/2", None, "block"),
             *[(f"http://casino-win.example.org/en/{i}", "casino-win.example.org", f"/en/{i}", None, "block") for i in range(4)],
             *[(f"http://garden-news.example.org/en/{i}", "garden-news.example.org", f"/en/{i}", None, "allow") for i in range(9)]]
    pages = spark.createDataFrame([(i, c[0], "<p>garden news</p>" if i % 2 else None, "z") for i, c in enumerate(cases)],
                                  "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in urls.filter_urls(pages, block, allow).collect()}
    assert [tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) for i in range(len(cases))] == [c[1:] for c in cases]
    assert got[6]["words"][:3] == ["www", "casino", "win"]
    assert urls.filter_urls(pages.where("false"), block, allow).count() == 0


def judged(spark, names, **options):
    pages = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "page_id long, url string, html string")
    return [r["verdict"] for r in urls.filter_urls(pages, [], [], **options).orderBy("page_id").collect()]


def test_clean_sites_have_no_blocked_url(spark):
    """Rare path words say nothing, whether or not something unwanted was seen elsewhere."""
    clean = [f"http://garden.example.org/en/page/{i}" for i in range(1000)] + [f"http://garden.example.org/{w}/x" for w in ("oak", "elm", "ash", "fir", "yew")]
    assert set(judged(spark, clean)) == {"allow"}
    both = judged(spark, clean + [f"http://casino-win.example.org/play/{i}" for i in range(30)])
    assert set(both[:1005]) == {"allow"} and set(both[1005:]) == {"block"}


def test_hosts_are_found_by_the_words_around_a_hidden_one(spark):
    """Half of the unwanted words are hidden from the labels; most of their hosts are found by the company they keep."""
    rng = np.random.default_rng(9)
    bad, good = ["bonus", "spin", "win", "lucky", "free"], ["garden", "school", "city", "news", "music", "river", "stone"]
    listed, hidden = ["casino", "poker", "betting"], ["jackpot", "slots", "roulette"]
    pair = lambda words: "-".join(rng.choice(words, 2, replace=False))
    hosts = [(f"{w}-{pair(bad)}", kind) for kind, words in (("listed", listed), ("hidden", hidden)) for w in words * 12] \
        + [(f"{rng.choice(good)}-{pair(good)}", "good") for _ in range(300)]
    got = judged(spark, [f"http://{h}.example.org/en/{i}" for i, (h, _) in enumerate(hosts)], listed=listed)
    share = {k: np.mean([v == "block" for v, (_, kind) in zip(got, hosts) if kind == k]) for k in ("listed", "hidden", "good")}
    assert share["listed"] == 1 and share["hidden"] > 0.8 and share["good"] == 0


def test_names_are_split_like_the_best_of_all_divisions():
    from itertools import combinations
    from math import log
    counts, total = {"a": 50, "ab": 9, "b": 20, "bab": 4, "ba": 6, "abab": 2}, 91
    cost = lambda w: log(counts[w] / total) if w in counts else log(10 / total) - len(w) * log(10)
    for name in ("ab", "abab", "babba", "xab", "abxxba", "aabbabab"):
        known = [{"start": i, "word": name[i:j], "n": counts[name[i:j]]} for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in counts]
        every = [[name[a:b] for a, b in zip((0, *cut), (*cut, len(name)))] for n in range(len(name)) for cut in combinations(range(1, len(name)), n)]
        got = urls.split_name(name, known, total)
        assert "".join(got) == name and abs(sum(map(cost, got)) - max(sum(map(cost, words)) for words in every)) < 1e-9


def test_overlong_hosts_stay_whole(spark):
    assert judged(spark, ["http://" + "ab" * 5000 + ".example.org/x", "http://good.example.org/x"]) == ["allow"] * 2


def test_shards_are_the_best_draws(spark):
    """The least of all draws, computed one shard at a time."""
    key, weights = F.col("id"), [1.0, 2.0, 0.5]
    one = [shards.rendezvous_shard(key, weights[:n + 1]).alias(f"s{n}") for n in range(3)]
    for r in spark.range(500).select("id", *one).collect():
        assert r["s0"] == 0 and r["s1"] in (0, 1) and r["s2"] in (r["s1"], 2)


@pytest.mark.parametrize("work", [cleaning.judge_documents, languages.document_languages, simhash.near_duplicates, shards.shard_documents])
def test_no_documents_give_no_rows(make_docs, work):
    assert work(make_docs(["a"]).where("false")).count() == 0
