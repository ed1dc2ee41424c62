"""The corpus operators applied to a folder of exports (``documents.parquet`` and its companions)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsumiki.llm import bpe, lengths, ring, word_lexicon
from tsumiki.llm.class_model import score_texts
from tsumiki.llm.decontamination import contaminated
from tsumiki.llm.near_duplicates import near_duplicates
from tsumiki.llm.part_codes import codebooks_digest, compress, with_label_error
from tsumiki.llm.quality_model import score_quality
from tsumiki.llm.quality_rules import judge
from tsumiki.llm.sentence_spans import remove_repeated_spans

#: Shards that the corpus is stored in.
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its two-word shingle set and its near-duplicate component."""
    return near_duplicates(_table(spark, root, "documents"), shingle=2).drop("text_key")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the bytes decoded from them."""
    encoded = bpe.decode(bpe.encode(_table(spark, root, "documents").select("doc_id", "text")))
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


@F.arrow_udf(T.StringType())
def _ids_digest(tokens: pa.Array) -> pa.Array:
    """SHA-256 of token ids stored as little-endian 32-bit integers."""
    ends = np.cumsum([0, *pc.list_value_length(tokens).to_numpy()])
    ids = tokens.flatten().to_numpy().astype("<u4")
    return pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def word_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count by the word vocabulary, with digests of its ids and of the text decoded from them."""
    encoded = word_lexicon.decode(word_lexicon.encode(_table(spark, root, "documents").select("doc_id", "text")))
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          _ids_digest("tokens").alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages cut that an earlier document or place holds already."""
    return remove_repeated_spans(_table(spark, root, "documents"))


def context_limit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Document and token totals for every encoded length taken as the context limit."""
    return lengths.context_limits(lengths.length_histogram(_table(spark, root, "documents")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one document at most."""
    placed = ring.assign_shards(_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "consistency")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's code and what it leaves of the vector, with the total per label."""
    coded = compress(_table(spark, root, "embeddings"))
    errors = with_label_error(coded.vectors.select("vec_id", "label", "code", "error"))
    return errors.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(coded.codebooks)).alias("codebooks_sha256"))


def rule_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule measures, and whether the quality rules keep it."""
    judged = judge(_table(spark, root, "documents"), _table(spark, root, "labels"))
    measures = [F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, "base_failed", "kept")


def _fold(folds: int):
    """The document's fold for held-out checks, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labels outside fold 0 of 5."""
    scored = score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), _fold(5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from the documents outside fold 2 of 7."""
    return score_texts(_table(spark, root, "documents"), _fold(7) == 2)
