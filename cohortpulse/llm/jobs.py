"""Jobs that run the corpus operators on the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.llm import (
    centroids, chat_format, decontamination, embedding_groups, line_chunks, mixing_model, packing, periodic_runs, secret_scan, shards, simhash,
    toxicity, url_templates,
)

URL_RULES = (
    url_templates.Rule("block", "net", "/"), url_templates.Rule("allow", "example.net", "/en/"),
    url_templates.Rule("block", "example.com", "/de/"), url_templates.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(parts: int, column: str = "doc_id") -> Column:
    """A stable number from 0 to ``parts`` - 1 for each document, for splits into training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, basic),
        F.sha2(joined(F.filter("secrets", lambda x: x.kind.isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never sees the held-out quarter of the labels."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, _table(spark, folder, "labels").where(_share(4) != 2))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (_share(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document holds too."""
    return line_chunks.remove_repeated_chunks(_table(spark, folder, "documents"))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_groups.near_vectors(_table(spark, folder, "embeddings"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_share(7) == 2).alias("held_out"))
    return mixing_model.score_documents(documents)


def chat_format_summary(turns: DataFrame) -> DataFrame:
    """What can be read back from the training examples of each conversation: its turns, its replies, its size."""
    examples = chat_format.reply_examples(turns)
    reply = chat_format.unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = (examples.withColumn("reply", F.when(F.col("loss_start").isNotNull(), reply))
            .groupBy("conv_id").agg(
                F.max_by("text", "example").alias("text"), F.sum(F.char_length("text")).alias("formatted_chars"),
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda x: x.reply), "").alias("replies"))
            .withColumn("turns", chat_format.turns_of(F.col("text"))))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("replies").cast("long").alias("loss_chars"), F.sha2(F.col("replies").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts that have the sources' mixture."""
    text = F.col("text").cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return shards.interleave(rows, 24, "source", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; ids are given by their checksum."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def simhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(_table(spark, folder, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked, by the fitting rule or by the template of its path."""
    return url_templates.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def runs_summary(documents: DataFrame) -> DataFrame:
    """For each document its longest run of repeated words, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(documents)
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x.length, -x.start, -x.period)))
    lines = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x.start, x.length, x.period)), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    rows = found.withColumn("_longest", longest)
    length, start, period = (F.col("_longest")[name] for name in ("length", "col2", "col3"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"), (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with the distance to the centroid and its digest."""
    found = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")
