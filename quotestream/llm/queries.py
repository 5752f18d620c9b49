"""Ready-made corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm import (
    byte_bpe,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality,
    repeated_spans,
    simhash,
    token_files,
)
from quotestream.session import run_dir
from quotestream.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(_documents(spark, tables_dir))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents, by a hash of their id, is held out of the fit."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere, as counts and a digest."""
    cut = repeated_spans.remove_repeated_spans(_documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "row.doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as a count and digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(_documents(spark, tables_dir), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_tokens(F.col("tokens"), ranks), 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document, named by its smallest doc_id, and the size of the class."""
    classes = near_duplicates.near_duplicate_classes(_documents(spark, tables_dir))
    return classes.withColumnRenamed("id", "doc_id")


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token files and list what the files hold for each."""
    path = run_dir(spark, "token_files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(_documents(spark, tables_dir), path, file.read())
    read = token_files.read_token_files(spark, path, as_bytes=True)
    n_tokens = (F.length("tokens") / 4).cast("long").alias("n_tokens")
    return read.select(F.col("id").alias("doc_id"), "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents: the line, the licence and how closely it matches."""
    return license_scan.scan_licences(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def link_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id among those it is linked with."""
    return simhash.similar_documents(_documents(spark, tables_dir))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
