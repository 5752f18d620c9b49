"""From raw documents to token ids: drop poor texts and near-copies, cut repeats, mix the sources, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before kept, and returns a DataFrame; all but the last keep the columns of
``documents``.  ``run`` writes every stage's result as a table in the shared
folder and hands it to the next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm import byte_bpe, mixing, near_duplicates, quality, repeated_spans
from quotestream.llm.staging import staged
from quotestream.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the ``labels`` table, scores 0.3 or more."""
    model = quality.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.3).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates, and equal rows once."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = classes.where("id <=> class_id").select("id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi").select(*COLUMNS).dropDuplicates(["doc_id", "text"])


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere; characters cut in half go too."""
    cut = repeated_spans.remove_repeated_spans(docs, COLUMNS)
    text = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    cut = cut.select("row.*", text.alias("new_text"))
    return cut.withColumns({"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target says."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("id", F.col("source").alias("of"), "copies").distinct()
    same = docs["doc_id"].eqNullSafe(taken["id"]) & docs["source"].eqNullSafe(taken["of"])
    return docs.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks).select(F.col("id").alias("doc_id"), "tokens")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
