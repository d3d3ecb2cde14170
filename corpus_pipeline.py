"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, corpus_dir) and returns a DataFrame,
which ``run`` writes as Parquet and reads again as the next step's ``docs``.  All steps but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language
from starmart.llm.packing import pack_documents
from starmart.llm.passages import cut_passages, repeated_passages
from starmart.llm.scratch import Scratch
from starmart.llm.simhash import near_duplicate_classes


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Name the language of unlabelled documents and remove those in which none can be recognised.

    Null texts and texts without letters go.  Without any labelled document there is nothing to
    learn, and every text with a letter stays as it is.
    """
    model = language.train(docs, F.lit(True))
    if not model.within:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with their place in the stored table, as a doc_id may be missing or repeated."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the first row of each group of near-duplicates."""
    rows = _numbered(docs)
    classes = near_duplicate_classes(rows, id_col="_row")
    kept = classes.where("component_id = _row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut passages that an earlier row holds too; every document stays."""
    rows = _numbered(docs)
    shorter = cut_passages(rows, repeated_passages(rows, id_col="_row"), id_col="_row")
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return shorter.withColumn("n_chars", n_chars).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``corpus_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, corpus_dir))
    return docs
