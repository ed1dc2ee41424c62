"""Structured Streaming jobs over the shop exports.

Each job reads an export folder as a file stream, keeps its running
aggregates in Spark's state store (progress and state live in a checkpoint
folder, so a restart resumes exactly where the last committed batch ended),
and upserts every micro-batch's changed keys into a table that readers can
query at any time.

A batch writes its changed keys only, and readers see all of them at once (see
``tsumiki.sources.versioned``). Update mode hands each batch the full new values
of the changed keys (not deltas), so replaying a batch after a failure leaves
the same table. An export without rows gives an empty table.

No watermark is set: rows arriving weeks late are still counted. The state
therefore keeps one entry per key (per day, customer, campaign day or line)
and lives in RocksDB, on the executors' disks rather than their heaps. The
change feed needs no state: each batch is compared with the stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators import lines as L
from tsumiki.operators.joins import broadcast_if_small
from tsumiki.operators.orders import distinct_lines
from tsumiki.plans.loads import CURRENT_LINE_COLUMNS, STATE_COLUMNS
from tsumiki.sources.tables import SCHEMAS, read_table
from tsumiki.sources.versioned import StoredTable

# files per micro-batch, so a large backlog is worked off in bounded batches
FILES_PER_BATCH = 256
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def export_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The export ``name`` under ``root`` as a file stream, oldest files first.

    Everything named ``{name}*.parquet`` in the folder belongs to the export,
    be it a file or a folder of part files, so later deliveries
    (``order_lines-2021-10-02.parquet``) join the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def _run(query_df: DataFrame, table: StoredTable, handler) -> None:
    """Work off all new files; progress and state live beside the table's data."""
    query_df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    q = (query_df.writeStream.outputMode("update")
         .option("checkpointLocation", f"{table.path}/_progress")
         .foreachBatch(handler)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def _keep_current(agg: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The table at ``path`` with the running aggregate ``agg`` of a stream, after all new files."""
    table = StoredTable(agg.sparkSession, path, keys)
    if not table.exists():
        table.replace(agg.sparkSession.createDataFrame([], agg.schema))
    _run(agg, table, lambda rows, _: table.change(rows))
    return table.read()


def daily_shipped_revenue_stream(spark: SparkSession, root: str, store: str, cfg: Config = DEFAULT) -> DataFrame:
    """Net revenue and line count shipped per day, each copy of a line counted."""
    lines = export_stream(spark, root, "order_lines")
    lines = L.valid_order_lines(lines).where(F.col("ship_dt").isNotNull())
    lines = L.with_net_price(lines, cfg).withColumn("revenue", E.line_revenue(F.col("net_price"), F.col("qty")))
    agg = (lines.groupBy(F.to_date("ship_dt").alias("ship_date"))
           .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    return _keep_current(agg, f"{store}/daily_shipped_revenue", ["ship_date"])


def customer_recency_stream(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Latest shipment and distinct valid lines per customer; copies count once."""
    lines = export_stream(spark, root, "order_lines")
    lines = L.valid_order_lines(lines).where(F.col("customer").isNotNull() & F.col("id").isNotNull())
    agg = (lines.select("id", "customer", "ship_dt").dropDuplicates(["id"])
           .groupBy("customer").agg(F.max("ship_dt").alias("last_ship_dt"), F.count(F.lit(1)).alias("lines")))
    return _keep_current(agg, f"{store}/customer_recency", ["customer"])


def coupon_issue_stream(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Running issued and used coupon counts per campaign and issue date; copies count once."""
    coupons = export_stream(spark, root, "coupons").where(F.col("coupon").isNotNull())
    agg = (coupons.select("coupon", "coupon_event", "issued_at", "used").dropDuplicates(["coupon"])
           .groupBy("coupon_event", F.to_date("issued_at").alias("issue_date"))
           .agg(F.count(F.lit(1)).alias("issued"), F.count_if(F.col("used")).alias("used")))
    return _keep_current(agg, f"{store}/coupon_issue_counts", ["coupon_event", "issue_date"])


def order_line_changes_stream(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Applies the status change feed to the current order-line table as a stream.

    The table starts as the line export (one row per id), stored whole before
    the first batch. Each batch takes the latest change per id. A change replaces
    a line's status fields when it is strictly later than the line's current time
    (on a tie the line keeps its values). That time only grows, so the result
    does not depend on arrival order, and a replayed batch changes nothing more.
    Feed rows for ids absent from the table go to a side table as they came, one
    partition per batch.
    """
    table = StoredTable(spark, f"{store}/order_lines_current", ["id"])
    side = f"{store}/order_line_changes_unknown_ids"
    if not table.exists():
        base = distinct_lines(read_table(spark, root, "order_lines"),
                              ["order_id", "customer", "goods", *STATE_COLUMNS, "updated_at"])
        table.replace(base.select(*CURRENT_LINE_COLUMNS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        rows.count()  # with the batch in memory its size is known, and small ones are broadcast
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*STATE_COLUMNS), "changed_at").alias("_state"),
                                        F.max("changed_at").alias("changed_at"))
        named = table.read().join(broadcast_if_small(latest), "id").persist()
        try:
            (rows.join(named.select("id"), "id", "left_anti").withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(side))
            table.change(named.where(F.col("changed_at") > F.col("updated_at")).select(
                "id", "order_id", "customer", "goods", *[F.col(f"_state.{c}").alias(c) for c in STATE_COLUMNS],
                F.col("changed_at").alias("updated_at")))
        finally:
            named.unpersist()
            rows.unpersist()

    _run(export_stream(spark, root, "order_line_changes"), table, apply)
    return table.read()
