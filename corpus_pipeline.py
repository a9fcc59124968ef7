"""From raw documents to packed training sequences.

The stages run in order. Each takes the session, the documents its
predecessor kept and the folder of the other tables; its result is written as
Parquet and read again before the next stage starts, so a lost executor or a
failed stage costs no finished work. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm import language, line_dedup, packing, quality, simhash
from placelink.llm.queries import read, vocabulary
from placelink.session import new_run_folder

# Posterior probability below which a document's language counts as undetermined.
MIN_LANGUAGE_SCORE = 0.5


def _row_and(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` for an operator to read, and all but the text packed in ``row``, where no new column can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), *columns)


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language codes.

    Null and empty texts, and texts without letters, have none.
    """
    found = language.identify(_row_and(docs, "text"), language.train(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _unpacked(kept.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    return _unpacked(quality.judged(_row_and(docs, "text", "lang", "source")).where("kept"), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count characters anew."""
    return line_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once if its row repeats."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(first.distinct(), F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(
        ["doc_id", "text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences. A null text counts as empty."""
    return packing.pack(docs, vocabulary(), keep=["doc_id"])


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("passages", remove_repeated_passages),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    folder, docs = new_run_folder(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            path = posixpath.join(folder, str(number))
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
