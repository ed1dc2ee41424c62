"""Near-duplicate texts by an inverted join on min-hash signature coordinates.

A text is the set of its ``shingle``-word runs. Its signature holds
``COORDINATES`` coordinates of ``HASHES`` min-hashes each. Every distinct set is
posted under the (coordinate, value) pairs of the first ``POSTED`` coordinates:
two sets with a Jaccard similarity of 0.8 agree on one coordinate with
probability 0.8^3 = 0.51, and on none of the posted ones with 0.49^20 = 6e-7.
Within a posting list, matches over the whole signature are counted from the
marks each posting carries (one byte per min-hash) rather than by merging the
other lists two sets share; pairs under the match threshold are dropped.

Retained pairs only place sets into families. Inside a family, similarities are
counted on the full shingle sets, so a reported link is exact. A list or family
of n sets yields at most n links, never all pairs, and no task holds more than a
bounded block of one:

* posting lists are range-partitioned, so a very long list spans many tasks;
* a family over the block size is dealt out at random several times, and what
  then still stands apart from its largest component is compared with every
  block, so that no link is missed;
* if more than a block stands apart, as with texts from one template, links are
  first sought by rare shingles: similar sets share several of those that come
  first in an order that puts the family's common shingles last. Only sets with
  common shingles among their first ones are left to compare, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import mix, shingle_set, small_batches, words
from tsumiki.operators.components import connected_components

COORDINATES, HASHES, POSTED = 24, 3, 20
#: Of the signature's 72 min-hashes, 57.6 agree on average at a similarity of 0.8; 39 or fewer do in one of 10^6 pairs.
MATCHES = 40
#: Most sets and shingles of a family in one block, and most postings of a list looked at together.
BLOCK_SETS, BLOCK_SHINGLES, LIST_CHUNK = 2000, 2_000_000, 4096
#: Times a family that is larger than one block is dealt out at random.
DEALS = 3
#: A shingle is common if more sets of its family have it, or more than one in ``MOST_COMMON`` of all shingles looked at.
SHORT_LIST, MOST_COMMON = 64, 2_000_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES * HASHES + 1, dtype=np.uint64)).reshape(2, 1, -1)
_SKETCH = "doc_id long, text_key long, n_shingles long, set_key binary, coordinates array<long>, marks binary"


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key (``xxhash64`` of the text), n_shingles, component_id and kept.

    Documents are linked if ``100 * intersection >= percent * union`` holds for
    their shingle sets; ``component_id`` is the smallest id reachable over
    links, and the document with that id is the one ``kept``. Words are cut at
    ASCII white space and read with A-Z as a-z; a text with fewer words than
    ``shingle`` is one shingle. ``percent`` must be 80 or more.

    Null, empty and blank texts have no shingles, are linked with nothing and
    kept. Repeated rows get equal results. A document without an id takes part
    in linking, but is represented by the smallest id of its component; if no
    member has an id, ``component_id`` is null and the document is kept. Other
    columns are ignored.
    """
    if percent < 80:
        raise ValueError("the signature is laid out for similarities of 80 percent or more")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    sketches = source.mapInArrow(lambda batches: _sketch(batches, shingle), _SKETCH).checkpoint()
    sets = (sketches.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("set_id"), F.min(F.struct("text_key", "doc_id")).alias("sample"),
                 F.first("n_shingles").alias("n_shingles"), F.first("coordinates").alias("coordinates"),
                 F.first("marks").alias("marks"))).checkpoint()
    families = connected_components(_candidates(sets)).select(
        F.col("node").alias("set_key"), F.col("component").alias("family"))
    classes = _linked_classes(source, sets, families, shingle, percent)

    named = sets.select("set_key", "set_id").join(classes, "set_key", "left").withColumn(
        "class_key", F.coalesce("class_key", "set_key"))
    smallest = named.groupBy("class_key").agg(F.min("set_id").alias("component_id"))
    # stored, so that both inputs of the next join are plain exchanges, whose large partitions Spark can split
    of_set = named.join(smallest, "class_key").select("set_key", "component_id").checkpoint()
    linked = sketches.where("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "set_key").join(of_set, "set_key")
    alone = sketches.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "text_key", "n_shingles", "component_id").unionByName(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = words(batch.column("text"))
        sizes, keys, coordinates, marks = [], [], [], []
        for row in range(batch.num_rows):
            shingles = shingle_set(found.key[found.of(row)], shingle)
            sizes.append(len(shingles))
            if len(shingles):
                least = _least(shingles)
                keys.append(np.array([mix(shingles).sum(), np.bitwise_xor.reduce(shingles)]).tobytes())
                coordinates.append(_coordinates(least))
                marks.append((least >> np.uint64(40)).astype(np.uint8).tobytes())
            else:
                keys.append(None), coordinates.append(None), marks.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(coordinates, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "coordinates", "marks"])


def _least(shingles: np.ndarray) -> np.ndarray:
    """The min-hashes of a set, a strip of shingles at a time."""
    least = np.full(COORDINATES * HASHES, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[at:at + 1024, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))).min(axis=0))
    return least


def _coordinates(least: np.ndarray) -> np.ndarray:
    """One value per posted coordinate, different between coordinates even for equal min-hashes."""
    each = mix(least).reshape(COORDINATES, HASHES)[:POSTED]
    return mix(each[:, 0] + mix(each[:, 1] + mix(each[:, 2] + np.arange(POSTED, dtype=np.uint64)))).view(np.int64)


def _candidates(sets: DataFrame) -> DataFrame:
    """Links (src, dst) between sets that share a posting and enough of their signature."""
    postings = sets.select(F.explode("coordinates").alias("posting"), "set_key", "marks")
    # by range, with the sets of a list in an order of its own: a long list is spread over tasks, each time differently
    ranged = postings.withColumn("place", F.xxhash64("posting", "set_key")).repartitionByRange("posting", "place")
    return (ranged.sortWithinPartitions("posting", "place").select("posting", "set_key", "marks")
            .mapInArrow(_match_lists, "src binary, dst binary").distinct())


def _match_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        posting = table.column("posting").to_numpy()
        if not len(posting):
            continue
        last = int(np.searchsorted(posting, posting[-1]))  # the last list may go on in the next batch
        if len(posting) - last > LIST_CHUNK:
            last = len(posting)
        yield from _match(table.slice(0, last))
        held = table.slice(last)
    if held is not None:
        yield from _match(held)


def _match(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links that connect the matching sets of each posting list; ``table`` is sorted by posting."""
    if table.num_rows < 2:
        return
    posting = table.column("posting").to_numpy()
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(posting), -1)
    same_list = posting[1:] == posting[:-1]
    near = same_list.copy()
    at = np.flatnonzero(same_list)
    near[at] = (marks[at] == marks[at + 1]).sum(axis=1) >= MATCHES
    sources, targets = [np.flatnonzero(near)], [np.flatnonzero(near) + 1]
    # lists in which every neighbour matches are connected by now; the others are searched
    starts = np.flatnonzero(np.concatenate([[True], ~same_list]))
    ends = np.append(starts[1:], len(posting))
    open_lists = np.unique(np.searchsorted(starts, np.flatnonzero(same_list & ~near), "right") - 1)
    for k in open_lists[ends[open_lists] - starts[open_lists] > 2]:
        for a in range(starts[k], ends[k], LIST_CHUNK):
            source, target = _spanning_links(marks[a:min(a + LIST_CHUNK, ends[k])])
            sources.append(source + a), targets.append(target + a)
    keys = table.column("set_key").combine_chunks()
    yield pa.RecordBatch.from_arrays([keys.take(pa.array(np.concatenate(x))) for x in (sources, targets)], ["src", "dst"])


def _spanning_links(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows which enough matching marks connect, directly or through others."""
    sources, targets = [], []
    left, frontier = np.arange(len(marks)), []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        at = frontier.pop()
        match = (marks[left] == marks[at]).sum(axis=1) >= MATCHES
        sources.append(np.full(match.sum(), at)), targets.append(left[match])
        frontier.extend(left[match])
        left = left[~match]
    return np.concatenate(sources), np.concatenate(targets)


def _linked_classes(source: DataFrame, sets: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(set_key, class_key) for all sets of families: equal class_key if exact links connect them."""
    members = families.join(sets.select("set_key", "sample", "n_shingles"), "set_key")
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = members.join(sizes, "family").select(
        "set_key", "family", "blocks", F.col("sample.text_key").alias("text_key"), F.col("sample.doc_id").alias("doc_id"))
    texts = (members.join(source, (members["text_key"] == source["text_key"]) & members["doc_id"].eqNullSafe(source["doc_id"]))
             .select("set_key", "family", "blocks", "text"))
    full = texts.mapInArrow(lambda batches: _full_sets(batches, shingle),
                            "set_key binary, family binary, blocks long, shingles binary").checkpoint()

    deals = F.when(F.col("blocks") > 1, F.sequence(F.lit(1), F.lit(DEALS))).otherwise(F.array(F.lit(0)))
    dealt = (full.withColumn("deal", F.explode(deals))
             .withColumn("block", F.pmod(F.xxhash64("set_key", "deal"), F.col("blocks"))))
    links = _links(dealt.groupBy("family", "deal", "block"), percent).checkpoint()
    classes = connected_components(links)
    if not full.where("blocks > 1").isEmpty():
        classes = connected_components(links.unionByName(_rest_links(full, classes, percent)))
    return classes.select(F.col("node").alias("set_key"), F.col("component").alias("class_key"))


def _rest_links(full: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links of large families' sets outside the family's largest class."""
    large = (full.where("blocks > 1").withColumn("size", F.octet_length("shingles") / 8)
             .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    largest = (large.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("family").agg(F.max(F.struct("n", "component")).alias("top"))
               .select("family", F.col("top.component").alias("largest")))
    large = large.join(largest, "family").withColumn("rest", F.col("component") != F.col("largest"))
    rest = large.where("rest")
    if _strips(rest).where("strips > 1").isEmpty():
        return _block_links(large, rest, percent)
    firsts = _first_shingles(large, percent).checkpoint()
    left = rest.join(firsts.where("common").select("set_key"), "set_key", "left_semi")
    return _rare_links(full, firsts, percent).unionByName(_block_links(large, left, percent))


def _strips(rest: DataFrame) -> DataFrame:
    return rest.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("strips"))


def _block_links(large: DataFrame, rest: DataFrame, percent: int) -> DataFrame:
    """Links between ``rest`` and all sets of its families; each group compares one block of both."""
    columns = ["family", "block", "strip", "set_key", "shingles"]
    strips = _strips(rest)
    here = (large.join(strips, "family").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
            .withColumn("strip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1))))
    everywhere = (rest.join(strips, "family").withColumn("strip", F.pmod(F.xxhash64("set_key", F.lit("strip")), F.col("strips")))
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return _links(here.select(columns).unionByName(everywhere.select(columns)).groupBy("family", "block", "strip"), percent)


def _first_shingles(large: DataFrame, percent: int) -> DataFrame:
    """(set_key, rest, common, shared, firsts): the first shingles of each set, without common ones.

    Sets that are similar enough share at least ``shared`` of their first
    shingles, the smaller number of both. ``common`` tells that common ones
    were among them.
    """
    rows = large.select("set_key", "rest", "shingles", F.xxhash64("family").alias("home"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, n = np.unique(np.concatenate(_family_shingles(batch)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counts = rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > SHORT_LIST).checkpoint()
    most = (large.agg(F.sum("size")).first()[0] or 0) / MOST_COMMON
    common = np.sort(counts.where(F.col("n") > most).select("key").toArrow().column("key").to_numpy())
    shared = large.sparkSession.sparkContext.broadcast(common)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            has_common, least, firsts = [], [], []
            for keys in _family_shingles(batch):
                is_common = known[np.searchsorted(known, keys) % len(known)] == keys if len(known) else np.zeros(len(keys), bool)
                least.append(max(1, len(keys) // 20))
                order = np.lexsort((keys, is_common))[:len(keys) * (100 - percent) // 100 + least[-1]]
                has_common.append(bool(is_common[order].any()))
                firsts.append(keys[order][~is_common[order]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), batch.column("rest"), pa.array(has_common, pa.bool_()), pa.array(least, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64()))], ["set_key", "rest", "common", "shared", "firsts"])

    return rows.mapInArrow(first, "set_key binary, rest boolean, common boolean, shared long, firsts array<long>")


def _family_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The shingles of each set as keys that differ between families."""
    homes = batch.column("home").to_numpy().view(np.uint64)
    return [mix(np.frombuffer(x, np.uint64) + home).view(np.int64) for x, home in zip(batch.column("shingles").to_pylist(), homes)]


def _rare_links(full: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """All links of those sets of the rest that have no common shingle among their first ones."""
    posted = firsts.select("set_key", "shared", (F.col("rest") & ~F.col("common")).alias("seeks"), F.explode("firsts").alias("key"))
    seeking = posted.where("seeks").select(F.col("set_key").alias("src"), F.col("shared").alias("src_shared"), "key")
    pairs = (seeking.join(posted.withColumnRenamed("set_key", "dst"), "key").where(~F.col("seeks") | (F.col("src") < F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), F.min(F.least("shared", "src_shared")).alias("least"))
             .where(F.col("n") >= F.col("least")).select("src", "dst"))
    sets = full.where("blocks > 1")
    both = (pairs.join(sets.select(F.col("set_key").alias("src"), F.col("shingles").alias("left")), "src")
            .join(sets.select(F.col("set_key").alias("dst"), F.col("shingles").alias("right")), "dst"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return both.select("src", "dst", "left", "right").mapInArrow(near, "src binary, dst binary")


def _full_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = words(batch.column("text"))
        full = [shingle_set(found.key[found.of(row)], shingle).tobytes() for row in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_key"), batch.column("family"), batch.column("blocks"), pa.array(full, pa.binary())],
            ["set_key", "family", "blocks", "shingles"])


def _links(blocks, percent: int) -> DataFrame:
    def linked(table: pa.Table) -> pa.Table:
        source, target = _exact_links([np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()], percent)
        keys = table.column("set_key").combine_chunks()
        return pa.table({"src": keys.take(pa.array(source)), "dst": keys.take(pa.array(target))})

    return blocks.applyInArrow(linked, "src binary, dst binary")


def _exact_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all sets of a block which similar enough pairs connect."""
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set adds to no intersection
    owner = np.repeat(np.arange(len(sets)), size)[shared]
    column = (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - low] = 1
        common += has @ has.T
    near = 100 * common >= percent * (size[:, None] + size - common)
    sources, targets = [], []
    left, frontier = np.arange(len(sets)), []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        at = frontier.pop()
        match = near[at, left]
        sources.append(np.full(match.sum(), at)), targets.append(left[match])
        frontier.extend(left[match])
        left = left[~match]
    return np.concatenate(sources), np.concatenate(targets)
