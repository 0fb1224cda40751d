"""Every corpus operator and pipeline stage on empty tables and on odd rows: nulls, repeats, long texts, clashing column names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortpulse.llm import (
    centroids, chat_format, decontamination, embedding_groups, line_chunks, mixing_model, packing, periodic_runs, secret_scan, shards, simhash,
    toxicity, url_templates,
)

# Names that the operators use for their own columns.
CLASHING = ("score", "key", "hash", "start", "end", "first", "found", "copies", "fingerprint", "component_id", "item_id", "ids", "secrets",
            "bucket", "place", "count", "a", "b", "_id", "_text", "shard", "slot", "_place", "_range", "_size", "held_out_", "item", "toxic")
TEXTS = [(1, "Plain words. More words here. "), (1, "Plain words. More words here. "), (2, None), (3, ""), (None, "no number"),
         (None, None), (4, "long " * 60_000), (5, "x" * 200_000), (6, "\x00\x1e ퟿ é\n\n"), (7, "same text"), (8, "same text")]


@pytest.fixture(scope="module", params=["odd", "empty"])
def documents(spark, request):
    rows = [(number, text, None if number == 3 else "en", "web" if number else None, len(text or "")) for number, text in TEXTS]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table = table.withColumns({name: F.lit("mine") for name in CLASHING})
    return table if request.param == "odd" else table.limit(0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and benchmark items, with nulls and repeats."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (1, 1, 0), (7, None, None), (None, 1, 1), (99, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, None), (None, "a b"), (2, ""), (2, "some item " * 20)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


OPERATORS = {
    "secrets": lambda d, _: secret_scan.find_secrets(d),
    "toxicity": lambda d, t: toxicity.score_toxicity(d, toxicity.train_toxicity(d, t("labels"))),
    "lines": lambda d, _: line_chunks.remove_repeated_chunks(d),
    "shards": lambda d, _: shards.interleave(d.select("doc_id", "text", "source"), 3, "source", ["doc_id", "text"]),
    "packing": lambda d, _: packing.pack_documents(d, os.environ["TOKENIZER_DIR"]),
    "simhash": lambda d, _: simhash.near_duplicates(d),
    "leaks": lambda d, t: decontamination.find_leaks(d, t("benchmark")),
    "model": lambda d, _: mixing_model.score_documents(d.withColumn("held_out", F.lit(False)), mixing_model.train_model(d)),
    "chat": lambda d, _: chat_format.reply_examples(d.selectExpr("doc_id as conv_id", "n_chars as turn", "source as role", "text", "hash", "said")
                                                    if "said" in d.columns else d.selectExpr("doc_id as conv_id", "n_chars as turn", "source as role", "text", "place")),
    "runs": lambda d, _: periodic_runs.find_runs(d),
    "urls": lambda d, _: url_templates.judge_urls(d.withColumnRenamed("text", "url"), [url_templates.Rule("block", "net", "/")], carry=["doc_id", "bucket"]),
    "clusters": lambda d, _: centroids.cluster_vectors(d.withColumns({
        "vec_id": F.col("doc_id"), "embedding": F.array(F.col("doc_id").cast("double"), F.length("text").cast("double"))}), clusters=3, size=2),
    "vectors": lambda d, _: embedding_groups.near_vectors(d.select(
        F.col("doc_id").alias("vec_id"), F.when(F.col("doc_id") > 2, F.array(F.lit(1.0), F.col("doc_id").cast("double"))).alias("embedding"),
        F.length("lang").alias("label"), "bucket", "first")),
}
#: Operators that give one row for each row, those without an id included.
ROW_BY_ROW = {"secrets", "toxicity", "lines", "shards", "model", "runs", "urls"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator(spark, documents, folder, name):
    found = OPERATORS[name](documents, lambda table: spark.read.parquet(f"{folder}/{table}.parquet")).collect()
    if name in ROW_BY_ROW:
        assert len(found) == documents.count()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, documents, folder, name, stage):
    result = stage(spark, documents, folder)
    rows = result.collect()
    if name != "packing":
        assert result.columns == documents.columns
    if name in ("toxicity", "line dedup", "decontamination"):
        assert len(rows) == documents.count()
