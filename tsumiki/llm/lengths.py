"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths.

Documents are encoded and folded to one row per length right away, so that
after the first pass nothing grows with the number of documents. Sums from the
longest length down then answer, for any limit, how many documents exceed it
and how many tokens are left if each text is cut there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.llm.bpe import SPLIT_PATTERN, TextEncoder, Vocabulary, default_ranks, parse_ranks, read_ranks
from tsumiki.llm.words import small_batches

#: Lengths summed in one window: no task sorts more rows than this, however long the longest text.
LENGTH_BLOCK = 4096
#: White space in a row from which on the library might overflow its stack.
LONG_BLANK = 10_000
_long_blank = re.compile(rf"\s{{{LONG_BLANK}}}").search


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> TextEncoder:
    return TextEncoder(Vocabulary(ranks))


def _count(text: str, ranks: bytes) -> int:
    if len(text) >= LONG_BLANK and _long_blank(text):
        return len(_encoder(ranks).encode([text])[0])
    return len(_tokenizer(ranks).encode_ordinary(text))


def length_histogram(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """(length, n_docs): how many documents encode to each number of tokens.

    Null and empty texts have length 0. Every row counts, repeated ones too;
    other columns are ignored. No documents give an empty histogram.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path or default_ranks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=2 << 20):
            lengths = [_count(t or "", ranks.value) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    lengths = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "length long")
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """The histogram with sums for each of its lengths taken as the context limit.

    Adds n_tokens (of the documents of that length), docs_at_most and
    share_at_most (the length's rank as a quantile), docs_longer,
    tokens_longer (whole documents over the limit) and tokens_kept (all
    documents, cut at the limit).
    """
    counts = (histogram.withColumn("n_tokens", F.col("length") * F.col("n_docs"))
              .withColumn("_block", F.floor(F.col("length") / LENGTH_BLOCK))).checkpoint()
    blocks = counts.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum("n_tokens").alias("_tokens"))
    # one row for each LENGTH_BLOCK lengths
    above = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sums = blocks.select("_block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("_docs", "_tokens")],
                         *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("_docs", "_tokens")])
    longer = Window.partitionBy("_block").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = (counts.join(sums, "_block")
           .withColumn("docs_longer", F.col("_docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
           .withColumn("tokens_longer", F.col("_tokens_above") + F.coalesce(F.sum("n_tokens").over(longer), F.lit(0))))
    docs_at_most = F.col("_docs_all") - F.col("docs_longer")
    return out.select("length", "n_docs", "n_tokens", docs_at_most.alias("docs_at_most"),
                      (docs_at_most / F.col("_docs_all")).alias("share_at_most"), "docs_longer", "tokens_longer",
                      (F.col("_tokens_all") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("tokens_kept"))


def at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """One row for any ``limit``, a length of the histogram or not: docs_longer, tokens_longer and tokens_kept.

    Empty histograms and limits under the shortest length are answered too.
    """
    below, above = F.col("length") <= limit, F.col("length") > limit
    return limits.agg(F.coalesce(F.sum(F.when(above, F.col("n_docs"))), F.lit(0)).alias("docs_longer"),
                      F.coalesce(F.sum(F.when(above, F.col("n_tokens"))), F.lit(0)).alias("tokens_longer"),
                      (F.coalesce(F.sum(F.when(below, F.col("n_tokens"))), F.lit(0))
                       + limit * F.coalesce(F.sum(F.when(above, F.col("n_docs"))), F.lit(0))).alias("tokens_kept"))


def quantile(limits: DataFrame, share: float) -> DataFrame:
    """One row with the shortest ``length`` that at least ``share`` of the documents do not exceed; null for no documents."""
    return limits.where(F.col("share_at_most") >= share).agg(F.min("length").alias("length"))
