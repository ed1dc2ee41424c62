"""From raw documents to training tokens: the corpus operators in the order in which they save the most work.

``STAGES`` lists the stages. Each takes (spark, docs, folder of exports) and
returns a DataFrame; its result is stored as Parquet and read again as the next
stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.llm import bpe
from tsumiki.llm.decontamination import without_contaminated
from tsumiki.llm.near_duplicates import near_duplicates
from tsumiki.llm.quality_rules import keep_good_texts
from tsumiki.llm.sentence_spans import remove_repeated_spans
from tsumiki.session import checkpoint_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts go."""
    return keep_good_texts(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows, one. Null and empty texts stay."""
    # one key without nulls serves both the join and the removal of repeats, so that texts are shuffled once
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")]
    kept = near_duplicates(docs).where("kept").select(*key, F.col("text_key").alias("_key"))
    keyed = docs.select("*", *key, F.xxhash64("text").alias("_key"))
    return keyed.join(kept, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    cut = remove_repeated_spans(docs).drop("removed_sentences")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids, and the text as decoded from these."""
    decoded = bpe.decode(bpe.encode(docs), data="text")
    return decoded.withColumn("text", F.col("text").cast("string")).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results go to a new folder beside the session's checkpoints."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
