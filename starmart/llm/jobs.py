"""Ready-made jobs over the corpus tables ``documents``, ``pages`` and ``embeddings``.

Each job takes (spark, corpus_dir), reads its whole table as Parquet and returns its whole result.
Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language
from starmart.llm.alignment import align_tokenizers
from starmart.llm.bpe_stream import bpe_round_trip
from starmart.llm.centroids import cluster_vectors
from starmart.llm.html_pages import extract_pages
from starmart.llm.licenses import scan_licenses
from starmart.llm.minhash import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.passages import repeated_passages
from starmart.llm.simhash import near_duplicate_classes
from starmart.llm.vector_search import top_inner_products


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, corpus_dir, "documents"), tokenizer)


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_round_trip(_table(spark, corpus_dir, "documents"), tokenizer)


def license_statements(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every statement of a known licence in the documents."""
    return scan_licenses(_table(spark, corpus_dir, "documents"))


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, corpus_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs, ~held_out)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(texts, model).drop("text")


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(_table(spark, corpus_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicate_classes(_table(spark, corpus_dir, "documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, corpus_dir, "pages"))


def shared_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Passages of the documents that an earlier document holds too."""
    return repeated_passages(_table(spark, corpus_dir, "documents"))


def resembling_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents grouped by a Jaccard similarity of their word shingles of at least 0.85."""
    return near_duplicates(_table(spark, corpus_dir, "documents"))


def clustered_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The embeddings in sixteen clusters."""
    return cluster_vectors(_table(spark, corpus_dir, "embeddings"))


def aligned_tokenizers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        _table(spark, corpus_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
