"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A document goes to the owner of the
first point clockwise from the hash of its key; a full shard passes what
exceeds its capacity on to the next shard clockwise that has room. So loads are
bounded by construction, and a change of the number of shards moves few
documents beside those that the new shard takes.

The ring is cut into a fixed number of cells. Only the count of each cell is
gathered to settle which shards its documents reach; documents are numbered
within their cell by range-partitioned ranking, so that many documents with one
key do not meet in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.operators.ranking import spread_row_number

#: Cells of the ring and points that each shard owns; both bound what is gathered and broadcast.
CELLS, POINTS = 1 << 16, 128


def assign_shards(docs: DataFrame, shards: int, headroom: float = 0.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``shard`` runs from 0 to ``shards - 1`` and ``slot`` from 0 without gaps in
    each shard. No shard gets more than ``1 + headroom`` times the mean number
    of documents; with no headroom, counts differ by one at most. ``size`` is
    the text's UTF-8 bytes plus 8, for the id.

    Null texts count as empty. Documents without an id and rows that repeat an
    id are placed like others; repeats share a starting point on the ring.
    Other columns are ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    slim = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.xxhash64(F.col(doc_id)).alias("_point"))
    slim = slim.withColumn("_cell", F.pmod("_point", F.lit(CELLS)).cast("int")).withColumn("_row", F.monotonically_increasing_id())
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = spread_row_number(slim, ["_cell"], ["_point", "text_crc32", "_row"], "_rank", partitions=tasks).checkpoint()
    counts = np.zeros(CELLS, np.int64)
    for cell, count in placed.groupBy("_cell").count().collect():  # at most CELLS rows
        counts[cell] = count
    schema = "_cell int, _from long, _to long, shard int, _slot long"
    parts = docs.sparkSession.createDataFrame(settle(counts, shards, headroom), schema)
    here = (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_to"))
    # at most one part for each cell and for each time a shard fills up
    return (placed.join(F.broadcast(parts), "_cell").where(here)
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from") - 1).alias("slot")))


def settle(counts: np.ndarray, shards: int, headroom: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, from, to, shard, first slot): which shard takes the documents ``from + 1`` to ``to`` of each cell."""
    total = int(counts.sum())
    room = np.full(shards, int(np.ceil((1 + headroom) * total / shards)))
    if not headroom:
        room = total // shards + (np.arange(shards) < total % shards)
    taken = np.zeros(shards, np.int64)
    place, owner = ring_points(shards, len(counts))
    out = []
    for cell in np.flatnonzero(counts).tolist():
        done = 0
        while done < counts[cell]:
            shard = int(owner[np.searchsorted(place, cell) % len(place)])
            part = min(int(counts[cell]) - done, int(room[shard] - taken[shard]))
            if part:
                out.append((cell, done, done + part, shard, int(taken[shard])))
                done += part
                taken[shard] += part
            if taken[shard] == room[shard]:  # its points leave the ring: later documents pass on clockwise
                place, owner = place[owner != shard], owner[owner != shard]
    return out


def ring_points(shards: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all shards' points in ring order, and who owns them; a shard's points do not depend on the others."""
    place = np.concatenate([np.random.default_rng([77, shard]).integers(0, cells, POINTS) for shard in range(shards)])
    owner = np.repeat(np.arange(shards), POINTS)
    order = np.lexsort((owner, place))
    return place[order], owner[order]
