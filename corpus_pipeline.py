"""Corpus pipeline: from raw documents to clean, pseudonymous, encoded training data.

Each stage is a function ``(spark, docs, root) -> DataFrame``. Its result is
written as Parquet and read again as the next stage's ``docs``; all but the
last return the columns of ``documents``. ``root`` is the data folder, which
also has the benchmark.

Rows are never told apart by their ids alone, so ids may be null or repeat.
Extra columns are passed on. No documents in give none out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.common import new_folder, remove, temporary_tables, with_places
from funnelkit.llm.contamination import find_items, item_finders
from funnelkit.llm.languages import UNKNOWN, predict_language, train_language_model
from funnelkit.llm.pieces import encode_and_decode
from funnelkit.llm.pseudonyms import pseudonymize
from funnelkit.llm.queries import documents, pseudonym_key, vocabulary
from funnelkit.llm.simhash import near_duplicates
from funnelkit.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents without a letter, which have no language: null, empty and blank texts among them.

    Keeps all if none has a language to learn from.
    """
    model = train_language_model(docs)
    return docs.where(predict_language(F.col("text"), model)["lang"] != UNKNOWN) if model.languages else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Equal rows form a group, and so do all texts without a word.
    """
    placed = with_places(docs).withColumn("_place", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_place"))
    spare = near_duplicates(placed, shingle=3, max_bits=3, id_col="_place").where("doc_id != component_id")
    return placed.join(spare.select(F.col("doc_id").alias("_place")), "_place", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; those without a text hold none."""
    finders = item_finders(docs, spark.read.parquet(table_path(root, "benchmark")))
    return docs.where(F.size(find_items(F.col("text"), finders)) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal numbers, addresses and dates by pseudonyms; a null text stays null."""
    return docs.withColumn("text", pseudonymize(F.col("text"), pseudonym_key()))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the sentence pieces of each text as ``piece_ids``; the text becomes what they decode to.

    A null text becomes an empty one without pieces. An earlier column ``piece_ids`` is replaced.
    """
    pieces = encode_and_decode(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return docs.withColumn("text", pieces).withColumns({"piece_ids": F.col("text.ids"), "text": F.col("text.text")})


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("sentence pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; only the last one's rows stay in the shared folder."""
    docs, before = documents(spark, sf_dir), None
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
