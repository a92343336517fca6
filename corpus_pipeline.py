"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents its predecessor kept and is written as Parquet
in the shared work folder before the next one starts, so a stopped run loses
no more than its current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.containment import find_items
from salesmart.llm.disclosure import find_private_spans, redact
from salesmart.llm.files import written
from salesmart.llm.importance import draw_documents, learn_ratios
from salesmart.llm.jaccard_join import near_duplicates
from salesmart.llm.jobs import vocabulary
from salesmart.llm.prefix_bpe import encode_documents
from salesmart.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to texts labelled good; null and empty texts are neutral."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    ratios = learn_ratios(docs, good)
    last, scored = draw_documents(docs, ratios, whole=True)
    return scored.where(F.col("draw") >= last).select("row.*")


def _row_key() -> Column:
    """Names a row by its id and text, as ids may be null or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key isn't among ``keys``."""
    named = docs.select(_row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    return named.join(keys.toDF("key"), "key", "left_anti")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and one of each repeated row.

    Documents without a word have no near duplicates and stay.
    """
    classes = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    kept = _without(docs, classes.where("doc_id <> class_id").select("doc_id").distinct())
    if not classes.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["key"])
    return kept.select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; those with a null text contain none."""
    found = find_items(docs.select(_row_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id").distinct()).select("row.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put labels in place of personal data and of the words that disclose it."""
    clean = find_private_spans(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit numbers."""
    encoded = encode_documents(docs, vocabulary("word_bpe_49k.json"))
    return written(encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"), "token-ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
