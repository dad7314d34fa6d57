"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables; all but the last return the columns of ``documents``.
``run`` stores what a stage returns and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm import queries
from roamlake.llm.jaccard_join import similarity_components
from roamlake.llm.language import identify_languages, learn_languages
from roamlake.llm.packing import pack_pieces, token_pieces
from roamlake.llm.secret_scan import redact_secrets
from roamlake.llm.support import stored
from roamlake.settings import fresh_workspace

ID_BUCKETS = 1 << 22    # values by which ids are told apart without a shuffle; bounds what is broadcast


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    return queries.verdicts(docs, docs.columns).where("kept").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents without a clear language; without any language label, all stay."""
    codes = learn_languages(docs)
    if not codes.languages:
        return docs
    return identify_languages(docs, codes).where("not ambiguous").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, once."""
    found = stored(similarity_components(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept")))
    # Texts are large: only those that may go, or whose id is repeated, move to be joined.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).alias("_bucket")
    unsure = F.broadcast(found.where("rows > 1 or not kept").select(bucket).distinct())
    docs = docs.select("*", bucket)
    kept = found.where("kept").select(F.col("doc_id").alias("_kept"))
    some = docs.join(unsure, "_bucket", "left_semi")
    some = (some.join(kept, some["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
    return docs.join(unsure, "_bucket", "left_anti").unionByName(some).drop("_bucket")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    kind = dict(docs.dtypes)["n_chars"]
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokenised documents into pieces and give each its place in a sequence."""
    pieces = token_pieces(docs, queries.tokenizer_json("word_bpe_49k.json"),
                          queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS)
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_identified),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = queries.documents(spark, folder)
    place = fresh_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
