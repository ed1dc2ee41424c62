"""Removal of passages that repeat within or across documents, by sliding spans of sentences.

From every sentence on, a run of consecutive sentences gets a key. It takes at
least ``SPAN`` sentences, and more until it holds ``SPAN_WORDS`` words. Keys
found more than once anywhere are repeated spans; their first occurrence (by
document id, then place) stays, and the sentences that any later occurrence
covers are removed. A longer shared passage is covered by the spans sliding
over it. Clauses count as sentences, so that a passage pasted into the middle
of a sentence is found but for the clauses at its two ends.

Only keys and places travel: the first pass counts keys, the second keeps the
occurrences of repeated ones. The tables that then meet on a key are stored
first, so that Spark can split a passage found in very many documents over
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import Words, mix, small_batches, utf8, words

#: Fewest sentences and fewest words in a span.
SPAN, SPAN_WORDS = 2, 12

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?,;:")] = True
#: The same marks in other scripts; each takes three bytes.
WIDE_ENDS = "。！？，、；：।॥"
_WIDE_ENDS = np.array([int.from_bytes(mark.encode()) for mark in WIDE_ENDS])


def remove_repeated_spans(docs: DataFrame, span: int = SPAN, span_words: int = SPAN_WORDS,
                          doc_id: str = "doc_id", text: str = "text", removed: str = "removed_sentences") -> DataFrame:
    """``docs`` with repeated spans cut from ``text`` and the number of cut sentences in ``removed``.

    A sentence ends after a word that ends in one of ``.!?,;:`` or of
    ``WIDE_ENDS``, at a line break, and at the end of the text; case and the
    amount of white space do not matter. In scripts without spaces, each
    character counts as a word. Repeats of fewer than ``span`` sentences or ``span_words``
    words are left alone. What is not cut stays as it is, white space included.

    Null texts stay null, texts without a full span stay as they are, and a
    text that repeats earlier ones throughout becomes empty; no row is dropped.
    Rows that agree in id and text count as one occurrence and get equal
    results. Documents without an id come last in the order. Other columns are
    kept; one named like ``removed`` is replaced.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64(F.col(text))).withColumn("_id", F.col(doc_id).cast("long"))
    texts = keyed.select("_id", "_text_key", F.col(text).cast("string").alias("text")).where(F.length("text") > 0)
    spans = texts.mapInArrow(lambda batches: _spans(batches, span, span_words),
                             "span long, unnamed boolean, doc_id long, text_key long, place int, until int")
    # copies of a row in one place are one occurrence, so a count above one may still be a single one
    repeated = spans.groupBy("span").count().where("count > 1").select("span").checkpoint()
    found = spans.join(repeated, "span").checkpoint()
    first = found.groupBy("span").agg(F.min(F.struct("unnamed", "doc_id", "text_key", "place")).alias("first")).checkpoint()
    later = found.join(first, "span").where(~F.struct("unnamed", "doc_id", "text_key", "place").eqNullSafe(F.col("first")))
    cuts = (later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "until")).alias("_places"))
            .withColumnRenamed("text_key", "_cut_key").withColumnRenamed("doc_id", "_cut_id"))

    joined = keyed.join(cuts, (F.col("_text_key") == F.col("_cut_key")) & F.col("_id").eqNullSafe(F.col("_cut_id")), "left")
    others = [c for c in docs.columns if c not in (text, removed)]
    packed = joined.select(F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias("row"),
                           F.col(text).cast("string").alias("text"), F.col("_places").alias("places"))
    schema = packed.select("row", "text", F.lit(0).alias("removed")).schema
    cut = packed.mapInArrow(_cut, schema)
    columns = [F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != removed]
    return cut.select(*columns, F.col("removed").alias(removed))


def _ends_wide(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before each place is one of ``WIDE_ENDS``."""
    last = [data[np.maximum(end - k, 0)].astype(np.int64) for k in (3, 2, 1)]
    return np.isin(last[0] << 16 | last[1] << 8 | last[2], _WIDE_ENDS)


def _sentence_starts(column: pa.Array, found: Words) -> np.ndarray:
    """The index of each sentence's first word, over all rows."""
    data, _ = utf8(column)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    starts = np.ones(len(found.key), bool)
    end = found.end[:-1]
    starts[1:] = _ENDS_SENTENCE[data[end - 1]] | _ends_wide(data, end) | (breaks[found.start[1:]] > breaks[found.end[:-1]])
    starts[found.row_start[:-1][found.row_start[:-1] < len(starts)]] = True
    return np.flatnonzero(starts)


def _spans(batches: Iterator[pa.RecordBatch], span: int, span_words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = words(batch.column("text"), cut_unspaced=True)
        start = _sentence_starts(batch.column("text"), found)
        if len(start) < span:
            continue
        end = np.append(start[1:], len(found.key))
        place = (np.arange(len(found.key)) - np.repeat(start, end - start)).astype(np.uint64)  # of each word in its sentence
        sentence = mix(np.add.reduceat(mix(found.key + place), start))
        row = np.searchsorted(found.row_start, start, "right") - 1
        last = np.maximum(np.arange(len(start)) + span - 1, np.searchsorted(end, start + span_words))
        first_sentence = np.searchsorted(start, found.row_start)
        keep = np.flatnonzero(last < first_sentence[row + 1])
        key, open_runs = np.zeros(len(start), np.uint64), keep
        for i in range(max(span, span_words)):  # a sentence has a word at least
            key[open_runs] = mix(key[open_runs] + sentence[open_runs + i])
            open_runs = open_runs[open_runs + i < last[open_runs]]
        of = pa.array(row[keep])
        ids = batch.column("_id").take(of)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[keep].view(np.int64)), ids.is_null(), ids, batch.column("_text_key").take(of),
             pa.array((keep - first_sentence[row[keep]]).astype(np.int32)),
             pa.array((last[keep] + 1 - first_sentence[row[keep]]).astype(np.int32))],
            ["span", "unnamed", "doc_id", "text_key", "place", "until"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        column = batch.column("text")
        texts, counts = column.to_pylist(), np.zeros(batch.num_rows, np.int32)
        places = batch.column("places")
        rows = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False))
        if len(rows):
            found, (data, offsets) = words(column, cut_unspaced=True), utf8(column)
            starts = _sentence_starts(column, found)
            for row in rows.tolist():
                of = starts[np.searchsorted(starts, found.row_start[row]):np.searchsorted(starts, found.row_start[row + 1])]
                gone = np.zeros(len(of), bool)
                for cut in places[row].as_py():
                    gone[cut["place"]:cut["until"]] = True
                # a sentence reaches to the next one's first word; white space before the first belongs to it
                bounds = np.concatenate([[offsets[row]], found.start[of[1:]], [offsets[row + 1]]])
                kept = [data[bounds[i]:bounds[i + 1]].tobytes() for i in np.flatnonzero(~gone)]
                texts[row], counts[row] = b"".join(kept).decode(), int(gone.sum())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts)],
                                         ["row", "text", "removed"])
