"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, source_dir) and works on all that the stage before it kept. run()
applies them to the documents table; every stage's result is written to the cluster's shared
folder and read back, so a lost executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import byte_bpe, decontamination, quality_rules, secret_scan, simhash
from kassa.llm.tables import read, stored
from kassa.operators.joins import join_dimension


KEY_COLUMNS = ("doc_id", "text", "lang", "source")


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a 64-bit hash of all that a row is judged by in place of its doc_id, which can be missing or stand in several rows."""
    return docs.withColumn("doc_id", F.xxhash64(*KEY_COLUMNS))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The rows whose key is no doc_id of removed. Only keys move if these prove small; otherwise each text moves once."""
    keys = stored(removed.select(F.col("doc_id").alias("__key")), "removed-rows")
    rows = docs.withColumn("__key", F.xxhash64(*KEY_COLUMNS))
    return join_dimension(rows, keys, "__key", "left_anti", split_hot_keys=True).select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents that fail the fixed quality limits or are outliers of their language and source.

    Null and empty texts have no words and go.
    """
    return _without(docs, quality_rules.judge(_keyed(docs)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the least doc_id, or one without if none has any.

    Null and empty texts, and others without words, are copies of each other.
    """
    found = stored(simhash.near_duplicates(_keyed(docs)).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")), "near-duplicates")
    ids = docs.select(F.xxhash64(*KEY_COLUMNS).alias("doc_id"), F.col("doc_id").alias("own_id")).distinct()
    order = F.struct(F.col("own_id").isNull().alias("missing"), "own_id", "doc_id")
    first = found.join(ids, "doc_id").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = stored(found.join(first.select(F.col("first.doc_id").alias("doc_id")), "doc_id").select("doc_id", "n"), "first-documents")
    # Rows that repeat as a whole share a key: they are set aside, and one of each comes back.
    repeated = kept.where("n > 1").select(F.col("doc_id").alias("__key"))
    rows = docs.withColumn("__key", F.xxhash64(*KEY_COLUMNS))
    again = join_dimension(rows, repeated, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)
    return _without(docs, found.join(kept.where("n = 1"), "doc_id", "left_anti")).unionByName(again)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents that are contaminated with benchmark text. Null and empty texts have none and stay."""
    return _without(docs, decontamination.judge(_keyed(docs), read(spark, source_dir, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret, and n_chars to match if there is such a column.

    Null and empty texts stay as they are.
    """
    found = secret_scan.find_secrets(docs.withColumnRenamed("secrets", "__secrets"))  # a column of docs may have that name
    clean = secret_scan.redact(F.col("text"), F.col("secrets"))
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        n_chars = F.length(clean).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("secrets") > 0, n_chars).otherwise(F.col("n_chars"))
    return found.withColumns(changed).drop("secrets").withColumnRenamed("__secrets", "secrets")


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with their token ids; null and empty texts have an empty list."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks(spark))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", redact_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
