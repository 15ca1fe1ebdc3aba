"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, root)``; ``root`` holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. Vocabulary files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.cleaning import judge_documents
from funnelkit.llm.contamination import contaminated
from funnelkit.llm.languages import document_languages
from funnelkit.llm.mixing import mix_documents
from funnelkit.llm.pieces import encode_and_decode
from funnelkit.llm.pseudonyms import pseudonymize
from funnelkit.llm.search import search_documents
from funnelkit.llm.shards import shard_documents
from funnelkit.llm.simhash import near_duplicates
from funnelkit.llm.token_files import token_file_digest
from funnelkit.llm.urls import filter_urls
from funnelkit.llm.whitening import whiten
from funnelkit.llm.wordpieces import count_word_pieces, pieces_of_model
from funnelkit.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def vocabulary(name: str) -> bytes:
    """A vocabulary file, read once by the driver and sent along with the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def pseudonym_key() -> bytes:
    """Key of the pseudonyms: ``PSEUDONYM_KEY``, or a public one that only suits trials."""
    return os.environ.get("PSEUDONYM_KEY", "public trial key").encode()


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as Huffman-coded token files; place, length and checksum of each as read back."""
    return token_file_digest(documents(spark, root), vocabulary("byte_bpe_50k.json").decode())


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of each document over 3-word shingles, and its group of near-duplicates within 3 bits."""
    found = near_duplicates(documents(spark, root), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word-piece count of each document."""
    first, later = pieces_of_model(vocabulary("piece_bpe_32k.model"))
    return documents(spark, root).select("doc_id", count_word_pieces(F.col("text"), first, later).alias("n_tokens"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its personal numbers, addresses and dates replaced by linked pseudonyms."""
    return documents(spark, root).select("doc_id", pseudonymize(F.col("text"), pseudonym_key()).alias("text"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pieces of each document and the text decoded from them, as counts and digests."""
    pieces = encode_and_decode(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return documents(spark, root).select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot and size of each document over 8 shards, and its shard among 9."""
    return shard_documents(documents(spark, root), n_shards=8)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and the verdict of line-first cleaning."""
    return judge_documents(documents(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on each page's URL by the rules below, else by the words in its host and path."""
    return filter_urls(spark.read.parquet(table_path(root, "pages")), block=["net/", "example.com/de/"],
                       allow=["example.net/en/", "org/fr/"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the score of their alignment."""
    return contaminated(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    return document_languages(documents(spark, root))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, its sources weighing 3, 1 and 2 in turn."""
    mixed = mix_documents(documents(spark, root), [3, 1, 2], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the 32 principal components, scaled to variance 1; one row a vector and component."""
    whitened = whiten(spark.read.parquet(table_path(root, "embeddings")), most=32)
    return whitened.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return search_documents(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")), top=10)
