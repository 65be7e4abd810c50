"""From raw documents to training sequences: filter, de-duplicate, redact, pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and
returns the documents it keeps, with the same columns; the last one returns
token sequences. ``run`` stores what a stage returns in the shared folder of the
cluster and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import ngram_join, packing, quality, recompression, secrets
from tidemark.llm.queries import QUALITY_LIMIT, default_vocabulary
from tidemark.llm.stored import Scratch, sized


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly junk."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), model, id_col="row")
    return scored.where(F.col("score") >= QUALITY_LIMIT).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id; a row without id only if no other has one.

    Ids may repeat, so rows are told apart by id and text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = ngram_join.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    marked = Scratch(spark, "copies").put(
        groups.groupBy("key").agg(F.bool_or(F.col("key") != F.col("component_id")).alias("copy"), F.count(F.lit(1)).alias("rows"))
        .where("copy or rows > 1"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    single = rows.join(sized(marked.select("key")), "key", "left_anti")
    repeated = rows.join(sized(marked.where("not copy").select("key")), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 13 and more words that an earlier document has; other texts stay as they are."""
    cut = recompression.remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")), keep=("row",))
    return _with_text(cut, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every secret found by a mark."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    return _with_text(found, secrets.redact(F.col("text"), F.col("spans")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two length, each document ending with token 1."""
    return packing.pack_documents(docs, default_vocabulary(), end_id=1)


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents in the column ``row`` with another text and its length."""
    rows = rows.select("row", text.alias("new"))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.put(stage(spark, docs, base_dir))
    return docs
