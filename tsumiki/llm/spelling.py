"""Groups spelling variants: words that differ by one letter, and the usual form of each.

One edit hardly changes how often each letter occurs: the letter counts of two
such words have a squared distance of 1 (a letter more or less) or 2 (one for
another). Matrix products of letter counts give the squared distances of all
pairs in a block at once, and only pairs at most two apart are compared letter
by letter.

Blocks keep the products small. Letters fall into groups, and a word's home
block is its count in each group, so all words of a block have one length. If
one letter is left out of the longer word, or out of both words of equal
length, the group counts of near words agree. So each word also visits the
blocks that lack one letter of one of its groups, and every near pair meets in
one block: visitors among themselves (equal length), and visitors with those
at home there (adjacent lengths).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import small_batches

#: A word: letters of the Latin alphabet with accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT, FORM_FACTOR = 7, 2, 10
#: Columns of the letter counts (rarer letters share them) and groups of letters; letters of similar frequency alternate.
COLUMNS, GROUPS = 32, 8
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Letters that a block may hold before it is cut into strips, which meet pairwise.
BLOCK_LETTERS = 400_000
#: Large blocks up to whose number their sizes are sent to every task.
BROADCAST_BLOCKS = 1_000_000
#: Distances computed at a time.
TILE = 2048

_FREQUENT = "etaoinsrhldcumfpgwybvkxjqz"
_GROUP = np.array([(_FREQUENT.find(chr(96 + c)) if 1 <= c <= 26 else c) % GROUPS for c in range(COLUMNS)])
_small = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all whole texts, with A-Z in lower case; null texts hold no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = regex.compile(LETTERS).findall, Counter()
        for batch in small_batches(batches):
            for t in batch.column("text").to_pylist():
                seen.update(find((t or "").translate(_small)))
            if len(seen) >= COUNTED_WORDS:
                yield _counts(seen)
                seen.clear()
        yield _counts(seen)

    return (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def spelling_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      factor: int = FORM_FACTOR) -> DataFrame:
    """Each word's usual form: (word, form, root, n, n_near, form_n).

    ``counts`` holds (word, n), one row a word. Words of fewer than
    ``least_length`` letters or ``least_count`` occurrences are left out, and so
    are nulls. ``n_near`` counts the words one inserted, deleted or replaced
    letter away. ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is at least ``factor`` times as frequent as the word,
    else null; ``factor`` is above 1. ``root`` is where following forms ends, the word itself without one.
    """
    words = counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n").checkpoint()
    near = near_pairs(words)
    both = near.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    usual = -F.col("best.m") >= F.col("n") * factor
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.m")).alias("form_n")).checkpoint()
    roots = _roots(formed.where(F.col("form").isNotNull()).select("word", "form"), words, factor)
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame, words: DataFrame, factor: int) -> DataFrame:
    """(word, root) for words with a form. Each step doubles how many forms are followed."""
    top = words.agg(F.max("n")).first()[0] or 1
    # each form is ``factor`` times as frequent as the last, so chains are short
    longest = math.log(top, factor) + 1
    roots = forms.withColumnRenamed("form", "root")
    for _ in range(max(1, math.ceil(math.log2(longest + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b): each pair of the distinct ``words`` (word, n) that one edit parts, once."""
    placed = words.mapInArrow(_place, "block long, visits byte, word string, n long")
    letters = F.sum(F.length("word").cast("long"))
    large = (placed.groupBy("block").agg(letters.alias("letters")).where(F.col("letters") > BLOCK_LETTERS)
             .select("block", F.ceil(F.col("letters") / BLOCK_LETTERS).cast("int").alias("strips")).checkpoint())
    if large.count() <= BROADCAST_BLOCKS:
        large = F.broadcast(large)
    # a word of a large block goes to every pair of strips that its own is part of
    strips, own = F.coalesce("strips", F.lit(1)), F.pmod(F.xxhash64("word"), F.coalesce("strips", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), strips - 1))
    dealt = placed.join(large, "block", "left").select("block", "visits", "word", "n", own.alias("own"), other.alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = dealt.select("block", low.alias("low"), high.alias("high"), (F.col("own") == low).alias("first"), "visits", "word", "n")
    return (dealt.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high")
            .mapInArrow(_compare, "a string, b string, n_a long, n_b long"))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the length of each word."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.fromiter(map(len, texts), np.int64, len(texts))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its home block (``visits`` -1) and in those without one letter of a group (``visits``: the group)."""
    power = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, GROUPS + 1, dtype=np.uint64)
    for batch in batches:
        codes, length = _codes(batch.column("word"))
        row = np.repeat(np.arange(len(length)), length)
        groups = np.bincount(row * GROUPS + _GROUP[codes % COLUMNS], minlength=len(length) * GROUPS).reshape(-1, GROUPS)
        home = (groups.astype(np.uint64) * power).sum(axis=1, dtype=np.uint64)
        visitor, group = np.nonzero(groups)
        block = np.concatenate([home, home[visitor] - power[group]]).view(np.int64)
        rows = pa.array(np.concatenate([np.arange(len(length)), visitor]))
        visits = np.concatenate([np.full(len(length), -1), group]).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block), pa.array(visits), batch.column("word").take(rows), batch.column("n").take(rows)], ["block", "visits", "word", "n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each block, from rows sorted by block; the last block of a batch may go on in the next."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if table.num_rows:
            starts = _block_starts(table)
            yield from _near(table.slice(0, starts[-1]), starts)
            held = table.slice(starts[-1])
    if held is not None:
        yield from _near(held, np.zeros(1, np.int64))


def _block_starts(table: pa.Table) -> np.ndarray:
    keys = [table.column(c).to_numpy() for c in ("block", "low", "high")]
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def _near(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    if table.num_rows < 2:
        return
    words = table.column("word").combine_chunks()
    codes, length = _codes(words)
    begin, visits = np.cumsum(length) - length, table.column("visits").to_numpy()
    first, crossing = table.column("first").to_numpy(), table.column("low").to_numpy() != table.column("high").to_numpy()
    columns = (codes % COLUMNS).astype(np.int64)
    left, right = [], []
    ends = np.append(starts[starts > 0], table.num_rows)
    for start, end in zip(starts, ends):
        if end - start < 2 or (visits[start:end] < 0).all():
            continue
        block = np.arange(start, end)
        row = np.repeat(block - start, length[start:end])
        inside = columns[begin[start]:begin[end - 1] + length[end - 1]]
        counts = np.bincount(row * COLUMNS + inside, minlength=len(block) * COLUMNS).reshape(-1, COLUMNS).astype(np.float64)
        visitors = visits[start:end] >= 0
        for a, b in _close(counts, visitors, first[start:end] if crossing[start] else None):
            left.append(a + start), right.append(b + start)
    if not left:
        return
    a, b = np.concatenate(left), np.concatenate(right)
    near = _one_edit(codes, begin, length, visits, a, b)
    a, b, n = pa.array(a[near]), pa.array(b[near]), table.column("n").combine_chunks()
    yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(a), n.take(b)], ["a", "b", "n_a", "n_b"])


def _close(counts: np.ndarray, visitors: np.ndarray, strip: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, visitor or home word) of a block whose letter counts are at most two apart, squared."""
    square = (counts * counts).sum(axis=1)
    rows = np.flatnonzero(visitors)
    for x in range(0, len(rows), TILE):
        a = rows[x:x + TILE]
        for y in range(0, len(counts), TILE):
            b = np.arange(y, min(y + TILE, len(counts)))
            distance = square[a, None] + square[b] - 2 * (counts[a] @ counts[b].T)
            i, j = np.nonzero(distance <= 2)
            i, j = a[i], b[j]
            keep = ~visitors[j] | (i < j)
            if strip is not None:  # two strips meet: pairs within one are found where that strip meets itself
                keep &= strip[i] != strip[j]
            yield i[keep], j[keep]


def _one_edit(codes: np.ndarray, begin: np.ndarray, length: np.ndarray, visits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs are one edit apart, as found in this block: ``a`` is at least as long as ``b``."""
    prefix = _common(codes, begin[a], begin[b], length[b], 1)
    suffix = _common(codes, begin[a] + length[a] - 1, begin[b] + length[b] - 1, length[b], -1)
    longer = length[a] == length[b] + 1
    replaced = (length[a] == length[b]) & (prefix + suffix == length[b] - 1)
    at = np.where(replaced, prefix, 0)
    # words of one home block meet in several; the pair counts where both lack the letter that differs
    here = (_GROUP[codes[begin[a] + at] % COLUMNS] == visits[a]) & (_GROUP[codes[begin[b] + at] % COLUMNS] == visits[b])
    return (longer & (prefix + suffix >= length[b])) | (replaced & here)


def _common(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters from ``a`` and ``b`` on agree, going by ``step``, up to ``most``."""
    agreed = np.zeros(len(a), np.int64)
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[codes[a[live] + step * agreed[live]] == codes[b[live] + step * agreed[live]]]
        agreed[live] += 1
        live = live[agreed[live] < most[live]]
    return agreed
