"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes each
result as Parquet to the shared folder and reads it again for the next stage, so a lost executor
costs no earlier stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.llm.leaks import drop_leaking
from onhand.llm.lines import drop_repeated_lines
from onhand.llm.packing import pack_documents
from onhand.llm.quality import keep_good
from onhand.llm.similar import keep_one_of_similar
from onhand.session import new_run_dir
from onhand.sources.tables import read_table


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    return keep_good(docs, read_table(spark, sf_dir, "labels")).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents repeat; a document stays even if nothing is left."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_similar(docs).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_bad),
    ("lines", drop_common_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, path = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
