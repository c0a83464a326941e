"""Removing lines that many documents repeat, such as notices, menus and licence headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.sources.tables import read_table

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line):
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's positions of the lines to drop: one row per (id, text hash) that has any.

    Lines are exploded and hashed to 128 bits; only hashes and positions are shuffled. Distinct
    documents are counted in two steps, (line, document) first, so a line found everywhere is
    combined before it meets in one task.
    """
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__text"),
                     F.posexplode(F.split(text_col, "\n", -1)).alias("__pos", "__line"))
             .withColumn("__key", line_key("__line"))
             .where(F.char_length("__key") >= min_chars)
             .select("__id", "__text", "__pos", F.xxhash64("__key").alias("__h1"),
                     F.xxhash64(F.lit(1), "__key").alias("__h2")))
    common = (lines.select("__h1", "__h2", "__id").distinct()
              .groupBy("__h1", "__h2").agg(F.count("*").alias("__docs"), F.max("__id").alias("__keep"))
              .where(F.col("__docs") >= min_docs).drop("__docs"))
    return (lines.join(common, ["__h1", "__h2"]).where("__id <> __keep")
            .groupBy("__id", "__text").agg(F.collect_set("__pos").alias("__drop")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with common lines cut from the text, plus ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters (trimmed, A-Z lower-cased) that occurs in at
    least ``min_docs`` documents stays only in the document with the largest id; there all its
    copies stay. The remaining lines are put together again by position. A null text counts
    as one empty line and becomes ''. Rows with a null id keep all their lines and are not
    counted. Rows that share an id count as one document. Columns of ``docs`` named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    drops = repeated_lines(docs, min_docs, min_chars, id_col, text_col)
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    joined = docs.join(drops, (docs[id_col] == drops["__id"])
                       & (F.xxhash64(docs[text_col]) == drops["__text"]), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drop"))
    text = (F.when(F.col("__drop").isNull(), F.coalesce(F.col(text_col), F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.col("__lines")[i]), "\n")))
    return (joined.withColumn("__lines", lines)
            .withColumns({"n_lines": F.size("__lines").cast("long"),
                          "n_dropped": F.coalesce(F.size("__drop"), F.lit(0)).cast("long"),
                          text_col: text})
            .drop("__lines", "__id", "__text", "__drop"))


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What common-line removal leaves of every document, as line counts and a text digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
