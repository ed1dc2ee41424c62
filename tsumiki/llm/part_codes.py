"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, each with a codebook of its own that is
refined in rounds. The distances from a batch's parts to the entries come from
a trie over its distinct parts, in lexicographic order: each node holds the
squared distances of its prefix to the same prefix of every entry, so parts
that begin alike share that work, and equal parts share all of it. The trie is
walked depth first, a run of siblings at a time, which bounds what is held.

Every round is one pass over the vectors that shuffles only sums per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Trie nodes whose distances are held at a time on each level.
SIBLINGS = 8192
#: Larger components (before scaling) would leave the range of exact 64-bit distances.
LARGEST = 2.0**18
#: Different labels up to which their sums are sent to every task.
BROADCAST_LABELS = 1_000_000


class Codes(NamedTuple):
    """Coded vectors (the input's columns, ``code`` and ``error``) and the codebooks (part, entry, component)."""

    vectors: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct, sorted ``parts``, the nearest entry (ties: the lower number) and the squared distance to it."""
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    # where the prefixes of each length begin among the sorted parts
    differs = np.ones((len(parts), parts.shape[1] + 1), bool)
    differs[:, 0] = False
    differs[1:, 1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    differs[:1] = True
    begins = [np.flatnonzero(differs[:, d]) for d in range(parts.shape[1] + 1)]

    def walk(depth: int, first: int, held: np.ndarray) -> None:
        """``held``: distances of consecutive nodes, from number ``first`` of their level on."""
        if depth == parts.shape[1]:
            best[first:first + len(held)] = held.argmin(axis=1)
            distance[first:first + len(held)] = held.min(axis=1)
            return
        below = begins[depth + 1]
        ends = np.append(begins[depth], len(parts))[[first, first + len(held)]]
        start, stop = np.searchsorted(below, ends)
        for at in range(start, stop, SIBLINGS):
            rows = below[at:min(at + SIBLINGS, stop)]
            parent = np.searchsorted(begins[depth], rows, "right") - 1 - first
            walk(depth + 1, at, held[parent] + (parts[rows, depth, None] - entries[:, depth]) ** 2)

    if len(parts) and len(entries):
        walk(0, 0, np.zeros((1, len(entries)), np.int64))
    return best, distance


def _cut(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """The vectors of a batch in integers, rounded down, as (vector, part, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(-1, parts, width // parts)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, each row's place among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place, np.diff(np.append(np.flatnonzero(new), len(parts)))


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    x = F.col(vector)
    return vectors.where(x.isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))


def _first_entries(usable: DataFrame, key: str, vector: str, entries: int) -> pa.Array:
    """The vectors with the smallest keys, in their order."""
    keys = [r[0] for r in usable.select(key).distinct().orderBy(F.asc_nulls_last(key)).limit(entries).collect()]
    wanted = F.col(key).isin(keys) | F.col(key).isNull() if None in keys else F.col(key).isin(keys)
    rows = usable.where(wanted).groupBy(key).agg(F.min(vector).alias("x")).orderBy(F.asc_nulls_last(key)).collect()
    return pa.array([r["x"] for r in rows], pa.list_(pa.float64()))


def _entry_sums(usable: DataFrame, vector: str, codebooks: np.ndarray, scale: int) -> DataFrame:
    """(part, entry, n, sums): how many parts are nearest to each entry, and their sum in each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(codebooks.shape[:2], np.int64)
        total = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            matrix = _cut(batch.column(0), len(codebooks), len(codebooks) * codebooks.shape[2], scale)
            for p, entries in enumerate(codebooks):
                parts, _, weight = _distinct(matrix[:, p])
                best, _ = nearest_entries(parts, entries)
                np.add.at(count[p], best, weight)
                np.add.at(total[p], best, parts * weight[:, None])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    each = usable.select(vector).mapInArrow(run, "part long, entry long, n long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[d]) for d in range(codebooks.shape[2])])
    return each.groupBy("part", "entry").agg(F.sum("n").alias("n"), sums.alias("sums"))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """Code every vector by the nearest entries of codebooks fitted to all of them.

    Components are taken times ``scale``, rounded down. A codebook starts as the
    parts of the vectors with the ``entries`` smallest keys (nulls last; of rows
    that repeat a key, the smallest vector). Each round moves every entry to the
    mean of the parts nearest to it, rounded down; an entry without parts stays.
    ``code`` holds two hexadecimal digits a part, ``error`` the squared distance
    that the code leaves. Rows whose vector is null or holds a null, infinite or
    undefined component are dropped, all others are kept, repeated rows each.
    Vectors with another number of components than the first, or with components
    beyond ``LARGEST``, take no part in the codebooks; their code and error are null.
    """
    usable, x = _usable(vectors, vector), F.col(vector)
    first = usable.where(F.size(x) > 0).orderBy(F.asc_nulls_last(key), F.size(x)).select(F.size(x)).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    fits = (F.size(x) == width) & (F.array_max(F.transform(x, F.abs)) <= LARGEST)
    fitting = usable.where(fits)
    codebooks = _cut(_first_entries(fitting, key, vector, entries), parts, width, scale).transpose(1, 0, 2)
    for _ in range(rounds):
        moved = codebooks.copy()
        for r in _entry_sums(fitting, vector, codebooks, scale).collect():  # at most parts x entries rows
            moved[r["part"], r["entry"]] = np.array(r["sums"]) // r["n"]
        codebooks = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = batch.column("x").is_valid()
            matrix = _cut(batch.column("x").drop_null(), parts, width, scale)
            code, error = np.zeros(matrix.shape[:2], np.uint8), np.zeros(len(matrix), np.int64)
            for p, book in enumerate(codebooks):
                distinct, place, _ = _distinct(matrix[:, p])
                best, distance = nearest_entries(distinct, book)
                code[:, p] = best[place]
                error += distance[place]
            at = pa.array(np.cumsum(fit.to_numpy(zero_copy_only=False)) - 1, mask=~fit.to_numpy(zero_copy_only=False))
            digits = pa.array([row.tobytes().hex() for row in code], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), digits.take(at), pa.array(error).take(at)], ["row", "code", "error"])

    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("code", "error")]
    packed = usable.select(F.struct(*others).alias("row"), F.when(fits, x).alias("x"))
    schema = packed.select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return Codes(packed.mapInArrow(run, schema).select("row.*", "code", "error"), codebooks)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over the rows with the same label, nulls together."""
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label")), "left").drop("_label")
