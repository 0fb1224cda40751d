"""Prepare documents for training: filter, deduplicate, decontaminate and pack them.

``STAGES`` lists the steps in order.  Each takes what the one before has kept
and returns rows with the columns of ``documents``; the last returns packed
token sequences.  Clean documents pass all stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.llm import decontamination, line_chunks, packing, simhash, toxicity
from cohortpulse.session import shared_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likely toxic; null and empty texts stay, and repeated rows are each judged."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return toxicity.score_toxicity(rows, model, carry=["row"]).where(F.col("score") < 0.3).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of documents that an earlier document holds too.

    No row goes, and null and empty texts stay as they are.
    """
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    cleaned = line_chunks.remove_repeated_chunks(rows, carry=["row"])
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return cleaned.select(*[changed[name] if name in changed else F.col("row")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Texts without words, null ones included, are one such group.  Rows without a doc_id stay,
    and so do all rows of a doc_id that is kept.
    """
    groups = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item; null and empty texts repeat none."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; a null or empty text is the one token that ends it."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
