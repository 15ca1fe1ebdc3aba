"""Line-first cleaning: judge each line, drop the failures, then reject documents that lost too much.

Page furniture comes in lines of its own: menus, breadcrumbs, cookie notices,
licence lines. Judging lines first keeps a good article in a cluttered page
and rejects a page that is nothing but furniture. All of it is column
expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WHITE = " \t\n\v\f\r"

#: A line of prose ends like this, perhaps inside a quotation or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
#: Lines of at most this many words must end like a sentence; longer ones are prose even if cut off.
SHORT_LINE = 8
#: Signs that prose has few of; punctuation isn't among them.
SYMBOL = r"[\p{S}#*%&@\\_]"
#: A word that ends in symbols, other than a figure with its unit such as 5%.
SYMBOL_END = rf"(?<!\p{{Nd}}){SYMBOL}(?=[\x20\x09-\x0D]|$)"
#: A line fails if more than this share of its words ends in symbols, or of its non-space characters are symbols.
MOST_SYMBOL_ENDS, MOST_SYMBOLS = 0.2, 0.15
#: Separators between the entries of a menu or breadcrumb.
NAVIGATION = r"[|»>•].*[|»>•]"
#: Phrases of notices that stand on many sites.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|cookie policy|uses? cookies|accept cookies|privacy policy|terms of (?:use|service)"
               r"|enable javascript|javascript is (?:disabled|required)|sign up for our newsletter|subscribe to our"
               r"|skip to (?:main )?content|licensed under|released under the|click here to|share (?:this )?on (?:facebook|twitter)"
               r"|powered by wordpress)\b|lorem ipsum|©|\(c\) \d{4}")
#: A document stays if at least this share of its non-space characters is in lines that pass.
LEAST_KEPT = 0.5


def line_passes(line: Column) -> Column:
    """Whether a line is text rather than navigation, boilerplate, a fragment or strewn with symbols."""
    n_words = F.size(F.split(F.btrim(line, F.lit(WHITE)), SPACE))
    strewn = (F.regexp_count(line, F.lit(SYMBOL_END)) > MOST_SYMBOL_ENDS * n_words) \
        | (F.regexp_count(line, F.lit(SYMBOL)) > MOST_SYMBOLS * F.regexp_count(line, F.lit(WORD)))
    return ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE) & ((n_words > SHORT_LINE) | line.rlike(SENTENCE_END)) \
        & ~(line.rlike(SYMBOL) & strewn)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, cleaned text and verdict of each row; a null text counts as empty and fails.

    White space at either end of a line, such as tabs and Windows line ends, changes no verdict.

    ``base_failed``: under 50 words, or over half of them in 3-word windows
    that occur more than once. ``kept``: the base passed and so did the lines
    that hold :data:`LEAST_KEPT` of the text. ``clean_text`` has those lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), lines.alias("_lines"),
                       F.when(trimmed == "", F.array().cast("array<string>"))
                       .otherwise(F.split(trimmed, SPACE)).alias("_words"))
    n_words = F.size("_words")

    # A 3-word window is known by its hash; only documents that repeat one need to know where.
    starts = F.when(n_words >= 3, F.sequence(F.lit(0), n_words - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("_sorted", lambda x, j: (x["h"] == F.get("_sorted", j - 1)["h"]) | (x["h"] == F.get("_sorted", j + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))

    def characters(parts: Column) -> Column:
        return F.length(F.regexp_replace(F.array_join(parts, ""), SPACE, "")).cast("long")

    rows = rows.select(
        "doc_id", n_words.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.filter("_lines", line_passes).alias("_passed"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (characters(F.col("_passed")) >= LEAST_KEPT * F.col("word_chars"))).alias("kept"),
        F.array_join("_passed", "\n").alias("clean_text"))
