"""The cleaning pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the one
before kept. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import near_duplicates, packing, phrase_index, quality, repeats
from tallyflow.session import scratch_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``; a null doc_id matches a null."""
    return docs.join(chosen.select(F.col("doc_id").alias("chosen")).distinct(),
                     F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the trees learn from the table of labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_quality(docs, quality.fit_quality_model(docs, labels))
    return _only(docs, judged.where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with nothing left go."""
    left = repeats.remove_repeats(docs, whole_characters=True, others=("lang", "source"))
    text = F.decode("kept", "utf-8")
    return left.select("doc_id", text.alias("text"), "lang", "source",
                       F.length(text).cast("long").alias("n_chars")).where(F.trim("text") != "")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _only(docs, phrase_index.find_contamination(docs, items).where("not contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(
        os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*COLUMNS)
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
