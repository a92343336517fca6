"""Jobs over the corpus tables, each taking ``(spark, root)`` and returning a DataFrame.

``root`` holds ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as
``{name}.parquet``. The folder of tokenizer files is named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    containment,
    disclosure,
    importance,
    infill,
    jaccard_join,
    language,
    multi_index,
    prefix_bpe,
    sharding,
    token_alignment,
    token_codes,
    toxicity,
)

TOXIC_FROM = 0.3


def vocabulary(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _read(spark, root, "embeddings")
    return multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and list what the files hold."""
    return token_codes.token_file_index(_read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that disclose it."""
    return disclosure.private_span_digests(_read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return containment.find_items(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, root, "documents")
    prototypes = language.learn_prototypes(docs.where(~language.held_out()))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, and how many documents it is linked to."""
    return jaccard_join.near_duplicates(_read(spark, root, "documents"))


def word_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return prefix_bpe.encoding_digests(_read(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for their likeness to texts labelled good, with their weights."""
    docs, good = _read(spark, root, "documents"), _read(spark, root, "labels").where("quality = 1")
    last, scored = importance.draw_documents(docs, importance.learn_ratios(docs, good))
    return scored.where(F.col("draw") >= last)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = _read(spark, root, "documents")
    model = toxicity.learn_toxicity(docs.where(~language.held_out()), _read(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    return token_alignment.alignment_report(_read(spark, root, "documents"), *files)


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged to fill in its middle, and restored again."""
    return infill.infill_digests(_read(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written into eight shards of nearly equal bytes."""
    return sharding.shard_contents(_read(spark, root, "documents"))
