"""The corpus operators applied to the tables of a folder.

Every function takes the session and the folder that holds the tables, and
works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm.bpe import encode_texts
from roamlake.llm.filter_audit import audit_orders, corpus_failures, mask_cells
from roamlake.llm.fingerprint import as_text, likeness, order_minhash, with_next
from roamlake.llm.html_text import extract_text
from roamlake.llm.jaccard_join import similarity_components
from roamlake.llm.language import identify_languages, learn_languages
from roamlake.llm.packing import pack_pieces, token_pieces
from roamlake.llm.quality import judge_quality
from roamlake.llm.ranked_search import search
from roamlake.llm.secret_scan import find_secrets
from roamlake.llm.sharding import shard_rows
from roamlake.llm.token_files import read_token_files, write_token_files
from roamlake.settings import fresh_workspace

SHARDS = 40
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
END_IN_FILES = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of at most 4096 tokens, packed into few sequences."""
    pieces = token_pieces(documents(spark, folder), tokenizer_json("word_bpe_49k.json"),
                          END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts it rests on."""
    return verdicts(documents(spark, folder), ["doc_id"]).select(
        "doc_id", "counts.words.n_words", "counts.word_chars", "counts.n_symbols",
        "counts.n_dup_lines", "counts.words.n_repeat_words", "base_failed", "kept", "quality")


def verdicts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Judged documents with ``base_failed`` and ``kept``.

    A document fails at once with fewer than 50 words or with more than half
    of them in repeated windows; else the weighed votes decide.
    """
    words, repeated = F.col("counts.words.n_words"), F.col("counts.words.n_repeat_words")
    failed = (words < 50) | (100 * repeated > 50 * words)
    return (judge_quality(docs, keep=keep).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all secrets in every document, counted and listed."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the decoded text."""
    return encode_texts(documents(spark, folder), tokenizer_json("byte_bpe_50k.json")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by id; never one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, folder)
    codes = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), codes).drop("text")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the last quarter of the text is replaced by the start
    of the next document, which is compared as well.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id", ["text", "print"],
                     lambda texts: texts.withColumn("print", order_minhash(F.col("text"))))
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter),
                      F.substring("next_text", F.lit(1), quarter))
    return (rows.select("doc_id", length.cast("bigint").alias("n_chars"), "print", "next_print",
                        edited.alias("edited"))
            .withColumn("edited_print", order_minhash(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("print")).alias("fingerprint"),
                    as_text(F.col("edited_print")).alias("edited_fingerprint"),
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next")))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by the share of five-word shingles."""
    return similarity_components(documents(spark, folder))


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove in each of their 120 orders, by language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit_orders(mask_cells(documents(spark, folder), corpus_failures(), labels), "ABCDE")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best: where it may have leaked."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, read back: each one's place, length and checksum."""
    path = fresh_workspace(spark, "tokens")
    write_token_files(documents(spark, folder), tokenizer_json("byte_bpe_50k.json"), END_IN_FILES, path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
