"""Text scoring with a Brown class bigram model.

The probability of a word is that of its class after the previous word's class,
times that of the word within its class. Classes come from exchange clustering,
in two steps. First the ``CORE`` most frequent words and the endings of all
others move, one at a time, to the class that raises the likelihood of the
training text most. Then every other word that occurs ``CLUSTERED`` times or
more moves to the class under which its own neighbours are likeliest, chosen
from counts of the classes beside it. Rarer and unseen words keep the class of
their ending.

The vocabulary, with the count and class of each word, grows with the corpus
and is never gathered. Each block of texts lists its distinct words once, those
meet the vocabulary in a join, and what it says goes back to their block. Only
frequent words are sent to every task instead. A word is frequent if it makes
up one in ``FREQUENT`` training tokens, so there are at most ``FREQUENT`` such
words in any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import mix, small_batches, utf8, words

CORE, ENDINGS, CLASSES, SWEEPS = 511, 256, 48, 8
CLUSTERED = 5
FREQUENT = 500_000
#: Added to class transitions, and the values tried for what is added to word counts.
TRANSITION_PRIOR, WORD_PRIORS = 0.1, (1.0, 0.7, 0.5, 0.35, 0.25, 0.15)

# endings are read without case, as words are: each word has one ending, however it is written
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[ord("A"):ord("Z") + 1] += np.uint64(32)

#: The token that ends every text, and precedes its first word.
END = mix(np.array([7], np.uint64))[0]
_END_KEY, _END_UNIT = int(END.view(np.int64)), CORE + ENDINGS


class Tokens(NamedTuple):
    """The tokens of a text column with an end token after each row: key, ending unit and row of each."""

    key: np.ndarray
    ending: np.ndarray
    row: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    found, (data, _) = words(column), utf8(column)
    last = _FOLDED[data[found.end - 1]]
    before = np.where(found.end - found.start > 1, _FOLDED[data[np.maximum(found.end - 2, 0)]], 0).astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64) + CORE
    rows = np.repeat(np.arange(len(column)), np.diff(found.row_start))
    at = found.row_start[1:]
    return Tokens(np.insert(found.key, at, END).view(np.int64), np.insert(ending, at, _END_UNIT), np.insert(rows, at, np.arange(len(column))))


class ClassModel(NamedTuple):
    """What every task needs to know of the training text."""

    total: int  # training tokens
    distinct: int
    prior: float
    frequent: np.ndarray  # keys, sorted
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    unit_classes: np.ndarray  # of the endings, for words that the training text lacks
    class_sizes: np.ndarray  # log10 of what word counts of a class are divided by


def _units(found: Tokens, core: np.ndarray, core_units: np.ndarray) -> np.ndarray:
    if not len(core):
        return found.ending
    at = np.searchsorted(core, found.key) % len(core)
    return np.where(core[at] == found.key, core_units[at], found.ending)


def word_counts(training: DataFrame) -> DataFrame:
    """(word, ending, n): how often each token occurs in the texts; folded per batch before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = tokens(batch.column("text"))
            key, first, n = np.unique(found.key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(found.ending[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    return training.mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def unit_bigrams(training: DataFrame, core: np.ndarray, core_units: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one; every task folds its texts into one table."""
    size = _END_UNIT + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in small_batches(batches):
            unit = _units(tokens(batch.column("text")), core, core_units)
            table += np.bincount(np.concatenate([[_END_UNIT], unit[:-1]]) * size + unit, minlength=size * size)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["at", "n"])

    pairs = training.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)  # one row for each pair of units at most
    out[pairs.column("at").to_numpy()] = pairs.column("n").to_numpy()
    return out.reshape(size, size)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, by moving units one at a time while the bigram likelihood of the classes rises."""
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    of = np.empty(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member  # counts of each unit with the classes next to it
    table = member.T @ after
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = of[u], bigrams[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            grown_rows, grown_columns = table + right, table + left[:, None]
            gain = (f(grown_rows) - f(table)).sum(axis=1) + (f(grown_columns) - f(table)).sum(axis=0)
            cell = table[diagonal, diagonal]  # where row and column cross, both and the unit's own pairs are added
            gain += f(cell + right + left + own) - f(cell + right) - f(cell + left) + f(cell)
            row, column = table.sum(axis=1), table.sum(axis=0)
            gain -= f(row + left + right.sum() + own) - f(row + left)
            gain -= f(column + right + left.sum() + own) - f(column + right)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                after[:, old] -= bigrams[:, u]
                after[:, new] += bigrams[:, u]
                before[:, old] -= bigrams[u]
                before[:, new] += bigrams[u]
        if not moved:
            break
    return of


def classes_by_neighbours(training: DataFrame, core: np.ndarray, core_units: np.ndarray, classes: np.ndarray, follows: np.ndarray) -> DataFrame:
    """(stem, class) of words outside the core with ``CLUSTERED`` occurrences or more; a stem is a word's key without its last 7 bits.

    ``classes`` holds the class of each unit and ``follows`` how often a class
    follows another. Each block of texts sends one short row for each of its
    words. Sorted by word, these are added up as they arrive, so that no task
    holds all rows of a frequent word.
    """
    end = classes[_END_UNIT]
    chances = np.log10(follows / follows.sum(axis=1, keepdims=True))
    sizes = np.log10(follows.sum(axis=0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = tokens(batch.column("text"))
            unit = _units(found, core, core_units)
            of = classes[unit]
            other = np.flatnonzero((unit >= CORE) & (unit != _END_UNIT))  # a text ends in the end token, so each has a next one
            stem = found.key[other] & ~np.int64(127)  # makes room for the class beside the word; from CLASSES on, after it
            beside = np.concatenate([stem | np.concatenate([[end], of])[other], stem | (of[other + 1] + CLASSES)])
            key, n = np.unique(beside, return_counts=True)
            # pairs of bytes: class and count; a count above 255 takes several
            times = (n + 254) // 255
            part = np.full(times.sum(), 255)
            part[np.cumsum(times) - 1] = n - 255 * (times - 1)
            key = np.repeat(key, times)
            stem, first = np.unique(key >> 7, return_index=True)
            offsets = 2 * np.append(first, len(key)).astype(np.int32)
            data = np.stack([key & 127, part], axis=1).astype(np.uint8)
            packed = pa.Array.from_buffers(pa.binary(), len(stem), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(stem), packed], ["stem", "beside"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(stems: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
            before, after = np.hsplit(table, 2)
            n = before.sum(axis=1)
            likelihood = before @ chances + after @ chances.T - n[:, None] * sizes
            kept = n >= CLUSTERED
            return pa.RecordBatch.from_arrays([pa.array(stems[kept]), pa.array(likelihood.argmax(axis=1)[kept].astype(np.int32))], ["stem", "class"])

        last_stem, last_row = np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))  # more rows of this word may follow
        for batch in batches:
            if not batch.num_rows:
                continue
            stems, group = np.unique(np.concatenate([last_stem, batch.column("stem").to_numpy()]), return_inverse=True)
            packed = batch.column("beside").cast(pa.large_binary())
            offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1, packed.offset * 8)
            pairs = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, 2)
            cell = np.repeat(group[len(last_stem):], np.diff(offsets) // 2) * 2 * CLASSES + pairs[:, 0]
            table = np.bincount(cell, pairs[:, 1], len(stems) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            table[:len(last_row)] += last_row  # the smallest word, as rows are sorted
            yield chosen(stems[:-1], table[:-1])
            last_stem, last_row = stems[-1:], table[-1:]
        yield chosen(last_stem, last_row)

    rows = training.mapInArrow(count, "stem long, beside binary")
    return rows.repartition("stem").sortWithinPartitions("stem").mapInArrow(choose, "stem long, class int")


def fit(training: DataFrame, counts: DataFrame, core_words: int = CORE) -> tuple[ClassModel, DataFrame]:
    """The model of the training texts, given their stored ``word_counts``, and the vocabulary (word, n, class)."""
    left_out = [F.sum(F.col("n") * F.log(F.col("n") - 1 + a)).alias(f"a{i}") for i, a in enumerate(WORD_PRIORS)]
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct"), *left_out).first()
    total, distinct = sums["total"], sums["distinct"]
    # each token is scored as if it had not been counted; the prior that does best stays
    prior = max(enumerate(WORD_PRIORS), key=lambda x: (sums[f"a{x[0]}"] or 0) - total * np.log(max(total - 1 + x[1] * (distinct + 1), 1)))[1]

    top = counts.where(F.col("word") != _END_KEY).orderBy(F.desc("n"), "word").limit(min(core_words, CORE)).toArrow().sort_by("word")
    core, core_units = top.column("word").to_numpy(), np.arange(len(top))
    bigrams = unit_bigrams(training, core, core_units)
    classes = exchange_classes(bigrams)
    member = np.eye(CLASSES)[classes]
    own = classes_by_neighbours(training, core, core_units, classes, member.T @ bigrams @ member + TRANSITION_PRIOR)
    of_core = pa.table({"stem": core >> 7, "class": classes[core_units].astype(np.int32)})
    own = own.unionByName(training.sparkSession.createDataFrame(of_core))
    of_ending = F.element_at(F.lit(classes.tolist()), F.col("ending") + 1)
    vocabulary = (counts.withColumn("stem", F.shiftright("word", 7)).join(own, "stem", "left")
                  .select("word", "n", F.coalesce("class", of_ending).cast("int").alias("class"))).checkpoint()

    frequent = vocabulary.where(F.col("n") * FREQUENT >= total).toArrow().sort_by("word")
    n_class, v_class = np.zeros(CLASSES), np.zeros(CLASSES)
    for of, n, v in vocabulary.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():  # one row for each class
        n_class[of], v_class[of] = n, v
    return ClassModel(total, distinct, prior, *(frequent.column(c).to_numpy() for c in ("word", "n", "class")), classes,
                      np.log10(n_class + prior * (v_class + 1))), vocabulary


_SUMS = "array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint, n_known: bigint, base: double, score: double>>"


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the texts that do not meet ``held_out``, a condition
    on ``doc_id``. ``score`` is the text's log10 probability, end token
    included; ``base_score`` that of single words with one added to each count;
    ``n_known`` counts tokens that the training texts hold. A word that they
    lack is scored like one more word of its ending's class.

    Null and empty texts consist of the end token. Documents without an id are
    learned from; repeated rows get equal scores and count each time. Without
    training texts all words are unseen. Other columns are ignored.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    source = source.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    training = source.where(~F.col("held_out")).select("text")
    model, vocabulary = fit(training, word_counts(training).checkpoint())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    blocks = source.mapInArrow(lambda batches: _blocks(batches, shared.value),
                               f"docs {_SUMS}, classes binary, rare array<int>, words array<bigint>")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    asked = blocks.select("block", F.posexplode("words").alias("place", "word"))
    known = (asked.join(vocabulary, "word").groupBy("block")
             .agg(F.collect_list(F.struct("place", "n", "class")).alias("known")))
    classed = blocks.drop("words").join(known, "block", "left").mapInArrow(
        lambda batches: _with_vocabulary(batches, shared.value), f"docs {_SUMS}, classes binary").checkpoint()
    transitions = class_transitions(classed, int(model.unit_classes[_END_UNIT]))
    return classed.mapInArrow(lambda batches: _with_transitions(batches, shared.value, transitions), """doc_id long, held_out boolean,
        n_tokens long, n_known long, train_tokens long, base_score double, score double""")


def _whole(values: pa.Array) -> pa.ListArray:
    """All values as a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _replaced(docs: pa.StructArray, **columns: np.ndarray) -> pa.StructArray:
    names = [field.name for field in docs.type]
    return pa.StructArray.from_arrays([pa.array(columns[name]) if name in columns else docs.field(name) for name in names], names)


def _blocks(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: sums over frequent words, a class for each token, and the places of all other words.

    A token that is still to be looked up has the class of its ending, marked by the highest bit.
    """
    for batch in small_batches(batches):
        found, rows = tokens(batch.column("text")), batch.num_rows
        count, of = np.zeros(len(found.key), np.int64), model.unit_classes[found.ending]
        if len(model.frequent):
            at = np.searchsorted(model.frequent, found.key) % len(model.frequent)
            same = model.frequent[at] == found.key
            count, of = np.where(same, model.frequent_counts[at], 0), np.where(same, model.frequent_classes[at], of)
        rare = count == 0
        listed, place = np.unique(found.key[rare], return_inverse=True)
        docs = pa.StructArray.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(np.bincount(found.row, minlength=rows)),
             pa.array(np.bincount(found.row[~rare], minlength=rows)),
             pa.array(np.bincount(found.row, np.where(rare, 0, np.log10(count + 1)), rows)),
             pa.array(np.bincount(found.row, np.where(rare, 0, np.log10(count + model.prior)), rows))],
            ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])
        classes = pa.array([(of + 128 * rare).astype(np.uint8).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([_whole(docs), classes, _whole(pa.array(place.astype(np.int32))), _whole(pa.array(listed))],
                                         ["docs", "classes", "rare", "words"])


def _tokens_of(batch: pa.RecordBatch, at: int) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """The documents of a block, and the class and document of each token."""
    docs = batch.column("docs")[at].values
    return docs, np.frombuffer(batch.column("classes")[at].as_buffer(), np.uint8), np.repeat(np.arange(len(docs)), docs.field("n_tokens").to_numpy())


def _with_vocabulary(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """Add what the vocabulary says of rarer words to each text's sums and classes."""
    for batch in batches:
        for at in range(batch.num_rows):
            docs, of, row = _tokens_of(batch, at)
            place, rare = batch.column("rare")[at].values.to_numpy(), of >= 128
            count = np.zeros(place.max() + 1 if len(place) else 0, np.int64)
            looked_up = np.zeros(len(count), np.uint8)
            if batch.column("known")[at].is_valid:
                known = batch.column("known")[at].values
                where = known.field("place").to_numpy()
                count[where], looked_up[where] = known.field("n").to_numpy(), known.field("class").to_numpy()
            of, row, count = of.copy(), row[rare], count[place]
            of[rare] = np.where(count > 0, looked_up[place], of[rare] & 127)
            docs = _replaced(docs, n_known=docs.field("n_known").to_numpy() + np.bincount(row[count > 0], minlength=len(docs)),
                             base=docs.field("base").to_numpy() + np.bincount(row, np.log10(count + 1), len(docs)),
                             score=docs.field("score").to_numpy() + np.bincount(row, np.log10(count + model.prior), len(docs)))
            yield pa.RecordBatch.from_arrays([_whole(docs), pa.array([of.tobytes()], pa.binary())], ["docs", "classes"])


def class_transitions(classed: DataFrame, end: int) -> np.ndarray:
    """log10 P(class | class before) in the training texts of the blocks; ``end`` is the class before a text's first word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                docs, of, row = _tokens_of(batch, at)
                learned = ~docs.field("held_out").to_numpy(zero_copy_only=False)[row]
                pair = np.concatenate([[end], of[:-1]]).astype(np.int64) * CLASSES + of
                table += np.bincount(pair[learned], minlength=CLASSES * CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table)), pa.array(table[table > 0])], ["pair", "n"])

    pairs = classed.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    follows = np.full(CLASSES * CLASSES, TRANSITION_PRIOR)  # one row for each pair of classes at most
    follows[pairs.column("pair").to_numpy()] += pairs.column("n").to_numpy()
    follows = follows.reshape(CLASSES, CLASSES)
    return np.log10(follows / follows.sum(axis=1, keepdims=True))


def _with_transitions(batches: Iterator[pa.RecordBatch], model: ClassModel, transitions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The scores of each text, from its sums and the classes of its tokens."""
    end = model.unit_classes[_END_UNIT]
    for batch in batches:
        for at in range(batch.num_rows):
            docs, of, row = _tokens_of(batch, at)
            n_tokens = docs.field("n_tokens").to_numpy()
            chance = transitions[np.concatenate([[end], of[:-1]]), of] - model.class_sizes[of]
            yield pa.RecordBatch.from_arrays(
                [docs.field("doc_id"), docs.field("held_out"), docs.field("n_tokens"), docs.field("n_known"),
                 pa.array(np.full(len(docs), model.total)),
                 pa.array(docs.field("base").to_numpy() - n_tokens * np.log10(model.total + model.distinct + 1)),
                 pa.array(docs.field("score").to_numpy() + np.bincount(row, chance, len(docs)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
