"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``embeddings``.

Each job takes a session and the folder, applies one operator to the whole
table and returns the result lazily.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm import html_text, language, line_dedup, packing, quality, simhash, toxicity, url_filter
from placelink.llm.bpe import with_tokens
from placelink.llm.substring_dedup import drop_repeated_windows
from placelink.llm.top_products import top_products
from placelink.llm.url_filter import Rule

# Host and path rules that decide before the URL classifier does.
URL_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"),
             Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def vocabulary(path: str | None = None) -> str:
    """Content of the tokenizer file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others.

    Components are scaled to whole numbers (256 steps per unit). Vectors with
    a null or non-finite component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, folder, "embeddings").select("vec_id", F.when(valid, whole).alias("vector"))
    found = top_products(vectors, F.col("vec_id") % 50 == 0, "vec_id", "vector", 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page's URL."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES, url_filter.train(), keep=["page_id"])


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text read back."""
    tokens = with_tokens(read(spark, folder, "documents"), vocabulary(tokenizer), keep=["doc_id"])
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack(read(spark, folder, "documents"), vocabulary(tokenizer), keep=["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judged(read(spark, folder, "documents"), keep=["doc_id"])


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the passages that an earlier document has."""
    return line_dedup.drop_repeated_passages(read(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = language.held_out("doc_id", 4, 2)
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, folder, "pages")
    texts = html_text.extract_text(pages, html_text.learn_weights(pages), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = language.held_out("doc_id", 5, 0)
    learned = docs.where(~held_out)
    # The drawn labels are few by design, so they can go to all tasks.
    drawn = toxicity.draw(read(spark, folder, "labels").where(~held_out).select("doc_id", "toxic"), "doc_id")
    labelled = learned.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    model = toxicity.train(labelled, language.train(learned))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left without words copied from earlier ones."""
    cut = drop_repeated_windows(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
