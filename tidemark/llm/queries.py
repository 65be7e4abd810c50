"""The operators of this subpackage applied to a folder of raw tables.

Every function takes ``(spark, base_dir)`` and covers the whole table. Where an
operator returns texts, spans or token ids, the query reports short digests of
them, so that results of large tables can be compared. Vocabulary files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, chat, fingerprint, neighbours, ngram_join, packing, page_text, quality, quality_rules, recompression, secrets,
               vector_codes, whitening)
from .stored import sized

#: Documents that score less are taken for junk.
QUALITY_LIMIT = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    coded = bpe.round_trip(_table(spark, base_dir, "documents"), default_vocabulary())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power-of-two training sequences of all documents, each document ending with token 1."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), default_vocabulary(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket_id")


def text_comparisons(texts: DataFrame) -> DataFrame:
    """Multiset fingerprints of ``text`` and ``edited``, and how near ``text`` is to ``edited`` and ``next``.

    ``texts`` has the columns doc_id, text, edited and next.
    """
    near = fingerprint.compare_texts(texts.withColumn("sizes", F.struct("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))),
                                     ["edited", "next"], id_col="sizes")
    return near.select("sizes.*", F.sha2("fingerprint", 256).alias("fingerprint"),
                       F.sha2("edited_fingerprint", 256).alias("edited_fingerprint"), "near_edited", "near_next")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what is read back from the formatted text and its loss mask."""
    return chat.read_back(chat.format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the spans as text."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, 75 percent alike."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 13 and more words that an earlier document has."""
    cut = recompression.remove_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out, whose labels are never used."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding among all others."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, base_dir, "pages"), page_text.train()).withColumn(
        "n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest whitened components; a deviation beyond 64 bits is null."""
    white = whitening.whiten(_table(spark, base_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of words, signs and repeats in every document, and whether it is kept."""
    return quality_rules.check_quality(_table(spark, base_dir, "documents"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error per vector and per label."""
    coded, books = vector_codes.compress_vectors(_table(spark, base_dir, "embeddings"), keep=("label",))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(sized(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
