"""URL filter: rules for hosts and paths first, then a classifier over the words in a URL.

Host names run words together. Each name is split into its likeliest words by
a unigram Viterbi search over word counts from the pages themselves; only the
substrings of each distinct name are looked up in those counts, so neither
table has to fit anywhere. Multinomial naive Bayes then weighs the words of
host and path. It learns from URLs whose host has a word of
:data:`UNWANTED`, and so also recognises hosts by the words around those. A
word counts against a URL only as far as it was seen more often with them than
elsewhere; where nothing unwanted was seen, every URL is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import write_and_reread

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host words of sites that training data should not have: gambling, pills, adult pages, spam, trackers, malware.
UNWANTED = ("casino", "poker", "bet", "bets", "betting", "jackpot", "slots", "pill", "pills", "viagra", "cialis", "adult",
            "porn", "xxx", "sex", "escort", "spam", "ads", "adserver", "track", "tracker", "malware", "warez", "torrent")
#: Longest word that a name is split into, and longest name that is split: a host part has no more letters.
LONGEST_WORD, LONGEST_NAME = 20, 63
#: Hashed words of the classifier; bounds what it keeps whatever the corpus size.
BUCKETS = 1 << 18
#: Further times that each word counts as seen, shared by both classes as all words are.
SMOOTHING = 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) whose host is ``host`` or a parent domain and whose path starts ``path``."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def split_name(name: str, words: list[dict], total: int) -> list[str]:
    """Likeliest division of ``name`` into words; ``words`` has its known substrings with start and count.

    An unknown part costs more with each letter, so known words win where they fit.
    """
    known = {(w["start"], len(w["word"])): w["n"] for w in words or []}
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get((start, end - start))
            cost = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            best[end] = max(best[end], (best[start][0] + cost, start))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for the distinct column ``name``, given ``word, n``; overlong names, which no host has, stay whole."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    short = F.length("name") <= LONGEST_NAME
    parts = names.where(short).select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")) \
        .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size")) \
        .select("name", (F.col("start") - 1).alias("start"), F.substring("name", F.col("start"), F.col("size")).alias("word"))
    # A name of 63 letters has 1,070 parts at most.
    found = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "word", "n")).alias("found"))

    @F.arrow_udf("array<string>")
    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for name, known in batches:
            yield pa.array([split_name(n, w, total) for n, w in zip(name.to_pylist(), known.to_pylist())], pa.list_(pa.string()))

    return names.where(short).join(found, "name", "left").select("name", split("name", "found").alias("words")) \
        .union(names.where(~short).select("name", F.array("name")))


def filter_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html", listed: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict, words`` for every page.

    A rule decides where one fits; elsewhere the classifier does, which learns
    from hosts with a word of ``listed``. It allows a URL without a host. Null
    and repeated rows are judged like others.
    """
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    urls, _ = write_and_reread(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
                               .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow])), "urls")
    hosts = urls.select("host").distinct()
    host_names = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"([^.:@-]+)"), 1)).alias("at", "name"))
    names = host_names.select("name").distinct()

    visible = F.regexp_replace(F.lower(F.col(html_col)), r"<(script|style)[^>]*>[^<]*|<[^>]*>", " ")
    spoken = pages.select(F.explode(F.split(visible, r"[^\p{L}]+")).alias("word"))
    # Hyphens show the words of some hosts; a name without any may be several words itself.
    hyphened = hosts.select(F.explode(F.filter(F.split("host", r"\."), lambda x: x.contains("-"))).alias("part")) \
        .select(F.explode(F.split("part", "-")).alias("word"))
    counts = spoken.union(hyphened).where(F.length("word").between(2, LONGEST_WORD)) \
        .groupBy("word").agg(F.count("*").alias("n"))
    counts, _ = write_and_reread(counts, "word-counts")
    words = host_names.join(segment_names(names, counts), "name").groupBy("host") \
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])).alias("host_words"))
    words, _ = write_and_reread(words, "host-words")  # a plain table lets Spark split the join for a very common host

    # Numbers in paths are page numbers; only that there is one says something.
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\d+", "0"), r"[^\p{L}0]+"), lambda w: w != "")
    judged = urls.join(words, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>"))) \
        .withColumn("words", F.concat("host_words", path_words))
    judged, _ = write_and_reread(judged, "url-words")
    unwanted = F.arrays_overlap("host_words", F.array(*map(F.lit, listed)))
    seen = judged.groupBy("host_words", path_words.alias("path_words")).agg(F.count("*").alias("n")) \
        .select(unwanted.alias("bad"), "n", F.explode(F.concat("host_words", "path_words")).alias("word")) \
        .groupBy("bad", F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("bucket")).agg(F.sum("n").alias("n"))
    sums = np.zeros((2, BUCKETS))
    for bad, bucket, n in seen.collect():  # two rows a bucket at most
        sums[int(bad), bucket] += n
    classes = sums.sum(axis=1, keepdims=True)
    if classes.all():
        sums += SMOOTHING * classes / classes.sum()
        weight = np.log(sums[1] / classes[1]) - np.log(sums[0] / classes[0])  # words never seen weigh nothing
    else:
        weight = np.zeros(BUCKETS)
    prior = judged.agg(F.count_if(unwanted), F.count("*")).first()
    bias = math.log((prior[0] + 1) / (prior[1] - prior[0] + 1)) if prior[0] else -math.inf

    @F.arrow_udf("double")
    def lean(buckets: pa.Array) -> pa.Array:
        return pa.array([bias + float(weight[np.array(b, np.int64)].sum()) for b in buckets.to_pylist()], pa.float64())

    learnt = F.when((F.size("words") > 0) & (lean(F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)))) > 0), "block") \
        .otherwise("allow")
    ruled = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isin(*allow), "allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, learnt).alias("verdict"), "words")
