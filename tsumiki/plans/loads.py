"""Loading the exports into clean tables, and merging the order-line change feed.

Loads read each export with its declared schema (a changed export fails),
keep one row per key, send rows without a key to a quarantine table with a
reason, write the clean table whole, and append a line to the load log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.sources import snapshots as SNAP
from tsumiki.sources.tables import SCHEMAS, check_every_file, read_table
from tsumiki.sources.versioned import StoredTable

STATE_COLUMNS = ["status", "ship_dt", "cancel_dt", "return_dt"]
CURRENT_LINE_COLUMNS = ["id", "order_id", "customer", "goods", *STATE_COLUMNS, "updated_at"]


@dataclass(frozen=True)
class LoadReport:
    table: str
    rows_read: int
    rows_written: int
    copies_removed: int
    quarantined: int


def load_keyed_table(spark: SparkSession, root: str, name: str, key: str, target: str) -> LoadReport:
    """Schema-checked load of one export into ``target``/``name``, one row per ``key``."""
    raw = read_table(spark, root, name)
    check_every_file(raw, SCHEMAS[name], name)
    quarantine = raw.where(F.col(key).isNull()).withColumn("reason", F.lit(f"null {key}"))
    clean = raw.where(F.col(key).isNotNull()).dropDuplicates([key])
    SNAP.replace_table(clean, f"{target}/{name}")
    SNAP.replace_table(quarantine, f"{target}/{name}_quarantine")
    # counts come from the written files, which keep row counts in their footers
    written = spark.read.parquet(f"{target}/{name}").count()
    quarantined = spark.read.parquet(f"{target}/{name}_quarantine").count()
    read = raw.count()
    report = LoadReport(name, read, written, read - quarantined - written, quarantined)
    log = spark.createDataFrame([(report.table, report.rows_read, report.rows_written, report.copies_removed,
                                  report.quarantined, dt.datetime.now())],
                                "table string, rows_read long, rows_written long, copies_removed long, "
                                "quarantined long, loaded_at timestamp")
    SNAP.append_rows(log, f"{target}/_load_log")
    return report


def goods_catalog_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Writes the product master unchanged and a report of SKUs listed more than once."""
    goods = read_table(spark, root, "goods_work")
    check_every_file(goods, SCHEMAS["goods_work"], "goods_work")
    SNAP.replace_table(goods, f"{target}/goods_work")
    counts = goods.groupBy("goods").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    report = goods.select("goods", "category_detail").join(counts, "goods", "inner")
    SNAP.replace_table(report, f"{target}/goods_work_repeated")
    return spark.read.parquet(f"{target}/goods_work_repeated")


def latest_line_state(order_lines: DataFrame, changes: DataFrame,
                      of_line: Sequence[str] = ("order_id", "customer", "goods")) -> DataFrame:
    """Current status fields per line id: the latest of its own rows and its changes, with the columns ``of_line``.

    The line's own rows are timed by ``updated_at``, feed rows by
    ``changed_at``. The winner is the candidate with the latest time, and on
    equal times the line's own row; a stale change (older than ``updated_at``)
    therefore changes nothing. Copies and arrival order have no effect, so
    applying the feed in batches gives the same result as applying it at once.
    Changes for ids without a line are dropped. Both inputs are read once and
    meet in one aggregate.
    """
    line, state = F.struct(*of_line), F.struct(*STATE_COLUMNS).alias("_state")
    own = order_lines.where(F.col("id").isNotNull()).select(
        "id", F.struct(F.col("updated_at").alias("t"), F.lit(1).alias("own")).alias("_rank"), state, line.alias("_line"))
    feed = changes.select(
        "id", F.struct(F.col("changed_at").alias("t"), F.lit(0).alias("own")).alias("_rank"), state,
        F.lit(None).cast(own.schema["_line"].dataType).alias("_line"))
    latest = own.unionByName(feed).groupBy("id").agg(
        F.max_by("_state", "_rank").alias("_state"), F.max("_rank").alias("_rank"), F.max("_line").alias("_line"))
    return latest.where(F.col("_line").isNotNull()).select(
        "id", "_line.*", "_state.*", F.col("_rank.t").alias("updated_at"))


def order_line_changes_merge(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Upserts the line export and its change feed into the keyed table ``target``/order_lines_merged.

    Only lines that are new or differ from the stored ones are written, in one
    switch; a run that stopped half-way changed nothing. Feed rows naming
    unknown ids go to a side table.
    """
    table = StoredTable(spark, f"{target}/order_lines_merged", ["id"])
    lines, changes = read_table(spark, root, "order_lines"), read_table(spark, root, "order_line_changes")
    current = latest_line_state(lines, changes)
    if table.exists():
        stored = table.read()
        same = [current[c].eqNullSafe(stored[c]) for c in current.columns if c != "id"]
        current = current.join(stored, reduce(and_, same, current["id"] == stored["id"]), "left_anti")
    table.change(current)
    unknown = changes.join(lines.select("id"), "id", "left_anti")
    SNAP.replace_table(unknown, f"{target}/order_line_changes_unknown_ids")
    return table.read().select(*CURRENT_LINE_COLUMNS)
