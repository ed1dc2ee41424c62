"""Streams resume without loss or double counting; loads enforce the declared schemas."""

import glob
import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tsumiki.plans import loads as LD
from tsumiki.plans import loads_sql as LS
from tsumiki.sources.tables import SchemaMismatch, read_table
from tsumiki.streaming import feeds as ST

from helpers import assert_same_as_sql, canonical


def test_daily_revenue_stream_resumes_across_arrivals(spark, root, scratch, duck):
    table = pq.read_table(f"{root}/order_lines.parquet")
    step = (table.num_rows + 2) // 3
    export, store = f"{scratch}/export", f"{scratch}/store"
    os.makedirs(export)
    for i in range(3):
        # each delivery is a new file in the export folder; the stream resumes from its checkpoint
        pq.write_table(table.slice(i * step, step), f"{export}/order_lines-{i}.parquet")
        out = ST.daily_shipped_revenue_stream(spark, export, store)
    assert_same_as_sql(out, duck, LS.DAILY_SHIPPED_REVENUE_SQL)


@pytest.mark.parametrize("job", [ST.order_line_changes_stream, ST.customer_recency_stream, ST.coupon_issue_stream,
                                 ST.daily_shipped_revenue_stream, LD.order_line_changes_merge])
def test_exports_without_rows_give_empty_tables(spark, root, scratch, job):
    for name in ("order_lines", "order_line_changes", "coupons"):
        os.makedirs(f"{scratch}/in/{name}.parquet")
        pq.write_table(pq.read_table(f"{root}/{name}.parquet").slice(0, 0), f"{scratch}/in/{name}.parquet/part-0.parquet")
    out = job(spark, f"{scratch}/in", f"{scratch}/out")
    assert out.count() == 0 and len(out.columns) >= 3


def test_stream_rerun_after_finish_changes_nothing(spark, root, scratch):
    first = canonical(ST.customer_recency_stream(spark, root, scratch).collect())
    second = canonical(ST.customer_recency_stream(spark, root, scratch).collect())
    assert first == second


def test_change_stream_matches_batch_merge(spark, root, scratch):
    streamed = canonical(ST.order_line_changes_stream(spark, root, f"{scratch}/s").collect())
    merged = canonical(LD.order_line_changes_merge(spark, root, f"{scratch}/b").collect())
    assert streamed == merged


def _rows_written(table):
    return sum(pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{table}/data-*/*.parquet"))


def test_merge_writes_only_changed_lines(spark, root, scratch):
    export, table = f"{scratch}/export", f"{scratch}/t/order_lines_merged"
    os.makedirs(export)
    for name in ("order_lines", "order_line_changes"):
        shutil.copyfile(f"{root}/{name}.parquet", f"{export}/{name}.parquet")
    first = canonical(LD.order_line_changes_merge(spark, export, f"{scratch}/t").collect())
    written = _rows_written(table)
    assert canonical(LD.order_line_changes_merge(spark, export, f"{scratch}/t").collect()) == first and _rows_written(table) == written
    # a later status of one line, made up for the test
    changes = pq.read_table(f"{root}/order_line_changes.parquet")
    known = {r[0] for r in first}
    at = next(i for i, x in enumerate(changes["id"].to_pylist()) if x in known)
    late = changes.slice(at, 1).to_pylist()[0] | {"status": "保留", "changed_at": datetime(2022, 1, 1)}
    pq.write_table(pa.concat_tables([changes, pa.Table.from_pylist([late], changes.schema)]), f"{export}/order_line_changes.parquet")
    merged = LD.order_line_changes_merge(spark, export, f"{scratch}/t")
    assert merged.where((F.col("id") == late["id"]) & (F.col("status") == "保留")).count() == 1 and merged.count() == len(first)
    assert _rows_written(table) == written + 1


def test_load_fails_on_a_changed_export(spark, root, scratch):
    changed = f"{scratch}/changed"
    os.makedirs(changed)
    t = pq.read_table(f"{root}/customers.parquet").drop(["point"])
    pq.write_table(t, f"{changed}/customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, changed, "customers")


def test_load_checks_every_file_of_an_export(spark, root, scratch):
    t = pq.read_table(f"{root}/customers.parquet")
    for kind, other in (("lacks", t.drop(["point"])), ("type", t.set_column(t.column_names.index("point"), "point", t["point"].cast("int32")))):
        folder = f"{scratch}/{kind}/customers.parquet"
        os.makedirs(folder)
        pq.write_table(t, f"{folder}/part-0.parquet")
        pq.write_table(other, f"{folder}/part-1.parquet")
        with pytest.raises(SchemaMismatch, match=r"\['[^',]*part-1"):
            LD.load_keyed_table(spark, f"{scratch}/{kind}", "customers", "customer", f"{scratch}/out-{kind}")


def test_streams_read_exports_stored_as_folders(spark, root, scratch):
    t = pq.read_table(f"{root}/coupons.parquet")
    os.makedirs(f"{scratch}/in/coupons.parquet")
    for i, start in enumerate(range(0, t.num_rows, t.num_rows // 2 + 1)):
        pq.write_table(t.slice(start, t.num_rows // 2 + 1), f"{scratch}/in/coupons.parquet/part-{i}.parquet")
    folder = canonical(ST.coupon_issue_stream(spark, f"{scratch}/in", f"{scratch}/a").collect())
    assert folder == canonical(ST.coupon_issue_stream(spark, root, f"{scratch}/b").collect()) != []


def test_change_stream_completes_a_base_load_that_stopped(spark, root, scratch):
    whole = canonical(ST.order_line_changes_stream(spark, root, f"{scratch}/whole").collect())
    # what a stop leaves: data of the base table, and no version that names it
    part = f"{scratch}/part/order_lines_current/data-stopped"
    os.makedirs(part)
    shutil.copy(glob.glob(f"{scratch}/whole/order_lines_current/data-*/*.parquet")[0], part)
    assert canonical(ST.order_line_changes_stream(spark, root, f"{scratch}/part").collect()) == whole
    unknown = spark.read.parquet(f"{scratch}/part/order_line_changes_unknown_ids")
    assert "received_at" in unknown.columns and unknown.count() > 0


def test_load_quarantines_rows_without_a_key(spark, root, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    t = pq.read_table(f"{root}/coupons.parquet")
    ids = t.column("coupon").to_pylist()
    ids[0] = None  # a coupon row exported without its id, made up for the test
    t = t.set_column(0, "coupon", pa.array(ids, pa.int64()))
    pq.write_table(t, f"{src}/coupons.parquet")
    report = LD.load_keyed_table(spark, src, "coupons", "coupon", f"{scratch}/out")
    assert report.quarantined == 1
    assert report.rows_written + report.copies_removed + report.quarantined == report.rows_read
    q = spark.read.parquet(f"{scratch}/out/coupons_quarantine")
    assert q.where(F.col("reason") == "null coupon").count() == 1


def test_change_stream_is_independent_of_arrival_order(spark, root, scratch):
    export = f"{scratch}/export"
    os.makedirs(export)
    shutil.copy(f"{root}/order_lines.parquet", f"{export}/order_lines.parquet")
    changes = pq.read_table(f"{root}/order_line_changes.parquet")
    step = (changes.num_rows + 2) // 3
    merged = canonical(LD.order_line_changes_merge(spark, root, f"{scratch}/b").collect())
    for i, start in enumerate(reversed(range(0, changes.num_rows, step))):
        # the newest changes arrive first and the oldest last, across separate micro-batches
        pq.write_table(changes.slice(start, step), f"{export}/order_line_changes-{i}.parquet")
        out = ST.order_line_changes_stream(spark, export, f"{scratch}/s")
    assert canonical(out.collect()) == merged
