"""Benchmark items in training texts, also with their numbers, names and units changed.

Texts are brought to a template: numbers, names and units of measure become
typed placeholders. A capitalised word that opens a sentence may be a name or
not, so windows with such a word are read both ways. The ``WINDOW``-token
windows of an item's template are looked up in the documents by a hash join, and
what a document shares with an item is then aligned by place. An occurrence that holds most of the item's
windows is the item if its slots are consistent: the same value in the item
stands for the same value in the occurrence throughout. Other occurrences, with
other values, do not count against it.

The plain words of each item are looked up in the same way, whatever their case,
so that verbatim copies in capitals or lower case are found too. An item of
fewer than ``WINDOW`` words is found where it makes up whole sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import SPACE_OR_PUNCTUATION, Words, mix, small_batches, utf8, words

WINDOW = 5
#: Percent of an item's windows that an occurrence must hold, and of its matched slots that must be consistent.
COVERAGE, CONSISTENT = 80, 80
#: Tokens put in or left out that an occurrence may have; for items with more windows than this, as many as they have.
SPREAD = 64
#: Windows of a document that are aligned at a time, and those that the next strip sees again for each token of reach.
STRIP, OVERLAP = 65_536, 4
#: Most distinct windows of all items whose keys are sent to every task (8 bytes each); with more, all windows are shuffled.
SENT_WINDOWS = 4_000_000
#: Most windows that are sent with their places and slots (some 200 bytes each); with more, Spark chooses how to join them.
SENT_PLACES = 100_000
#: Units of measure that become a placeholder after a number.
UNITS = """mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs oz ton tons ml l liter liters litre litres
gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years
percent dollar dollars cent cents euro euros pound pounds kmh mph degrees""".split()

_NUMBER, _NAME, _UNIT = (mix(np.array([i], np.uint64))[0] for i in (101, 102, 103))
_PLAIN = 104  # keys of plain words begin with this, so that they differ from those of templates
_UNIT_KEYS = np.sort(words(pa.array([" ".join(UNITS)])).key)
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, text_key, item_id, coverage, consistency), one row for each item that a document holds.

    ``text_key`` is ``xxhash64`` of the document's text and tells documents
    with equal or no ids apart; repeated rows give one result. ``coverage`` is
    the percentage of the item's template windows found in the document's best
    occurrence of it, ``consistency`` that of the slots there whose value agrees.

    Null and empty texts match nothing. Items without an id are reported with
    a null id. Other columns are ignored.
    """
    schema = "window long, place long, slots array<long>, id long, text_key long"
    item_rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    item_rows = item_rows.withColumn("text_key", F.xxhash64("text"))
    of_items = (item_rows.dropDuplicates(["text_key"]).mapInArrow(lambda b: _template_windows(b, None, of_items=True), schema)
                .withColumnRenamed("text_key", "item_key").drop("id")).checkpoint()
    known = None
    distinct = of_items.select("window").distinct()
    if distinct.count() <= SENT_WINDOWS:
        known = np.sort(distinct.toArrow().column("window").to_numpy())
    few = of_items.count() <= SENT_PLACES
    shared = docs.sparkSession.sparkContext.broadcast(known)
    doc_rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    of_docs = (doc_rows.withColumn("text_key", F.xxhash64("text"))
               .mapInArrow(lambda b: _template_windows(b, shared.value), schema).withColumnRenamed("id", "doc_id"))

    def sent(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if few else rows

    window = F.struct("place", "window", "slots")
    templates = of_items.groupBy("item_key").agg(
        F.collect_list(window).alias("item"), F.countDistinct("place").alias("places"))
    places_of = of_items.groupBy("item_key", "window").agg(F.sort_array(F.collect_list("place")).alias("at"))
    # sets, so that repeated rows of a document add nothing
    found = (of_docs.join(sent(places_of), "window")
             .groupBy("doc_id", "text_key", "item_key").agg(F.collect_set(window).alias("found"), F.collect_set("at").alias("at")))
    # no occurrence holds more of the item than the whole document
    likely = found.join(sent(templates), "item_key").where(
        100 * F.size(F.array_distinct(F.flatten("at"))) >= COVERAGE * F.col("places"))
    held = likely.select("doc_id", "text_key", "item_key", "found", "item").mapInArrow(
        _occurrences, "doc_id long, text_key long, item_key long, coverage double, consistency double")
    forms = F.explode(F.array("text_key", F.bitwise_not("text_key")))
    ids = item_rows.select(F.col("id").alias("item_id"), forms.alias("item_key")).distinct()
    best = F.max(F.struct("coverage", "consistency")).alias("best")
    return held.join(sent(ids), "item_key").groupBy("doc_id", "text_key", "item_id").agg(best).select("doc_id", "text_key", "item_id", "best.*")


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no item; columns as they were."""
    held = contaminated(docs, items, doc_id, text).select(
        F.col("doc_id").alias("_held_id"), F.col("text_key").alias("_held_key")).distinct()
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("_held_id")) & (F.xxhash64(F.col(text)) == F.col("_held_key"))
    return docs.join(held, same, "left_anti")


def _sentence_openings(data: np.ndarray, found: Words) -> np.ndarray:
    """Whether each word is the first of a sentence."""
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(found.key), bool)
    opens[1:] = ends[found.start[1:]] > ends[found.end[:-1]]
    opens[found.row_start[:-1][found.row_start[:-1] < len(opens)]] = True
    return opens


def _template(data: np.ndarray, found: Words, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens of all rows, the value behind each placeholder (0 for other words), that of each word which is
    a name if its capital is not due to the sentence it opens (0 for others), and where rows start."""
    lead, second = data[found.start], data[np.minimum(found.start + 1, len(data) - 1)]
    number = (lead >= ord("0")) & (lead <= ord("9"))
    # A-Z, and the capitals from A with grave to Thorn
    capital = (lead >= ord("A")) & (lead <= ord("Z")) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    token = found.key.copy()
    token[capital & ~opens] = _NAME
    after_number = np.concatenate([[False], number[:-1]]) & ~opens
    token[after_number & (_UNIT_KEYS[np.searchsorted(_UNIT_KEYS, found.key) % len(_UNIT_KEYS)] == found.key)] = _UNIT
    token[number] = _NUMBER
    slot = np.isin(token, [_NUMBER, _NAME, _UNIT])
    # neighbours of one type are one value: 3.5, or a first and a last name
    begins = np.ones(len(token), bool)
    begins[1:] = ~slot[1:] | (token[1:] != token[:-1])
    begins[found.row_start[:-1][found.row_start[:-1] < len(begins)]] = True
    at = np.flatnonzero(begins)
    behind = mix(np.add.reduceat(found.key, at)) | np.uint64(1)
    value, opening = np.where(slot[at], behind, np.uint64(0)), np.where((capital & opens)[at], behind, np.uint64(0))
    return token[at], value, opening, np.searchsorted(at, found.row_start)


def _keys(tokens: np.ndarray, at: np.ndarray | slice, size: int, seed: int = 0) -> np.ndarray:
    """The keys of the ``size``-token windows that begin at the given places."""
    first = np.arange(len(tokens))[at]
    key = np.full(len(first), seed, np.uint64)
    for i in range(size):
        key = mix(key + tokens[first + i])
    return key.view(np.int64)


def _template_windows(batches: Iterator[pa.RecordBatch], known: np.ndarray | None, of_items: bool = False) -> Iterator[pa.RecordBatch]:
    """The windows of each text, or only those among the sorted keys ``known``, if there are any such.

    Of the items, the plain words are a form of their own: its windows carry
    the inverted bits of ``text_key``.
    """
    for batch in small_batches(batches):
        column = batch.column("text")
        found, (data, _) = words(column, gaps=SPACE_OR_PUNCTUATION, cut_unspaced=True), utf8(column)
        if not len(found.key) or known is not None and not len(known):
            continue
        opens = _sentence_openings(data, found)
        token, value, opening, row_start = _template(data, found, opens)

        def rows(key: np.ndarray, at: np.ndarray, starts: np.ndarray, behind: np.ndarray | None) -> pa.RecordBatch:
            """The windows at the places ``at``; ``behind`` holds the values of placeholders, if the form has any."""
            if known is not None:
                kept = known[np.searchsorted(known, key) % len(known)] == key
                key, at = key[kept], at[kept]
            row = np.searchsorted(starts, at, "right") - 1
            values = np.zeros(len(at) * WINDOW, np.int64) if behind is None else behind[at[:, None] + np.arange(WINDOW)].view(np.int64).ravel()
            slots = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(values))
            text_key = batch.column("text_key").take(pa.array(row))
            if of_items and behind is None:
                text_key = pc.bit_wise_not(text_key)
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(at - starts[row]), slots, batch.column("id").take(pa.array(row)), text_key],
                                              ["window", "place", "slots", "id", "text_key"])

        def whole(starts: np.ndarray) -> np.ndarray:
            """The places where a window begins that ends in the same row."""
            at = np.arange(max(0, starts[-1] - WINDOW + 1))
            return at[at + WINDOW <= starts[np.searchsorted(starts, at, "right")]]

        at = whole(row_start)
        yield rows(_keys(token, at, WINDOW), at, row_start, value)
        named = np.concatenate([[0], np.cumsum(opening != 0)])
        at = at[named[at + WINDOW] > named[at]]
        yield rows(_keys(np.where(opening != 0, _NAME, token), at, WINDOW), at, row_start, np.where(opening != 0, opening, value))

        at = whole(found.row_start)
        yield rows(_keys(found.key, at, WINDOW, _PLAIN), at, found.row_start, None)
        closes = np.append(opens[1:], True)
        length = np.diff(found.row_start)[np.searchsorted(found.row_start, np.arange(len(opens)), "right") - 1]
        for size in range(1, WINDOW):
            at = np.flatnonzero(opens[:len(opens) - size + 1] & closes[size - 1:])
            at = at[at + size <= found.row_start[np.searchsorted(found.row_start, at, "right")]]
            if of_items:  # only short items are looked up as a whole
                at = at[length[at] == size]
            yield rows(_keys(found.key, at, size, _PLAIN + size), at, found.row_start, None)


class Windows(NamedTuple):
    """Template windows of one text: place, key, and the values behind the placeholders (0 for other words)."""

    place: np.ndarray
    key: np.ndarray
    slots: np.ndarray

    def take(self, at: np.ndarray | slice) -> Windows:
        return Windows(self.place[at], self.key[at], self.slots[at])


def _windows(column: pa.ListArray, row: int) -> Windows:
    rows = column[row].values
    found = Windows(rows.field("place").to_numpy(), rows.field("window").to_numpy(),
                    rows.field("slots").flatten().to_numpy().reshape(-1, WINDOW))
    return found.take(np.lexsort((found.key, found.place)))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of document and item of which the document has an occurrence, with the measures of the best one."""
    for batch in batches:
        rows, measures = [], []
        for row in range(batch.num_rows):
            best = _best_occurrence(_windows(batch.column("found"), row), _windows(batch.column("item"), row))
            if best is not None:
                rows.append(row), measures.append(best)
        of = pa.array(rows, pa.int64())
        coverage, consistency = np.array(measures, float).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(of) for c in ("doc_id", "text_key", "item_key")), pa.array(coverage), pa.array(consistency)],
            ["doc_id", "text_key", "item_key", "coverage", "consistency"])


def _best_occurrence(doc: Windows, item: Windows) -> tuple[float, float] | None:
    """Coverage and consistency of the item's best occurrence that meets both limits.

    Windows of one occurrence lie about as far from each other as in the item,
    so each distance between places in document and item is tried as the
    occurrence's own. Where a window is found more than once, the one nearest
    to that distance is taken: phrases that an item repeats keep apart. Of two
    readings of a window, the one with fewer placeholders counts.
    """
    places = len(np.unique(item.place))
    reach = max(SPREAD, places)
    item = item.take(np.argsort(item.key, kind="stable"))
    filled = (item.slots != 0).sum(axis=1)
    best = None
    for at in range(0, len(doc.key), STRIP):
        strip = doc.take(slice(at, at + STRIP + OVERLAP * (places + 2 * reach)))
        low = np.searchsorted(item.key, strip.key)
        times = np.searchsorted(item.key, strip.key, "right") - low
        of_doc = np.repeat(np.arange(len(times)), times)
        of_item = np.arange(len(of_doc)) + np.repeat(low - np.cumsum(times) + times, times)
        shift = strip.place[of_doc] - item.place[of_item]
        order = np.argsort(shift, kind="stable")
        shift, of_doc, of_item = shift[order], of_doc[order], of_item[order]
        own, count = np.unique(shift, return_counts=True)
        first, last = np.searchsorted(shift, own - reach), np.searchsorted(shift, own + reach, "right")
        for k in np.argsort(-count, kind="stable"):
            if 100 * (last[k] - first[k]) < COVERAGE * places:
                continue
            part = slice(first[k], last[k])
            place = item.place[of_item[part]]
            nearest = np.lexsort((filled[of_item[part]], np.abs(shift[part] - own[k]), place))
            nearest = nearest[np.unique(place[nearest], return_index=True)[1]]
            coverage = 100 * len(nearest) / places
            if coverage < COVERAGE:
                continue
            consistency = _consistency(item.slots[of_item[part][nearest]], strip.slots[of_doc[part][nearest]])
            if consistency >= CONSISTENT and (best is None or coverage + consistency > sum(best)):
                best = coverage, consistency
                if sum(best) == 200:
                    return best
    return best


def _consistency(of_item: np.ndarray, of_doc: np.ndarray) -> float:
    """Percent of slots in which a value of the item meets the value that it meets most often."""
    filled = of_item != 0
    if not filled.any():
        return 100.0
    pairs, n = np.unique(np.stack([of_item[filled], of_doc[filled]]), axis=1, return_counts=True)
    starts = np.flatnonzero(np.concatenate([[True], pairs[0, 1:] != pairs[0, :-1]]))
    return 100 * np.maximum.reduceat(n, starts).sum() / n.sum()
