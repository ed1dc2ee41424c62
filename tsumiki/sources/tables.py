"""Declared schemas of the shop exports, and readers that enforce them.

Each export is a Parquet dataset named after its table. Reading checks the
file schema against the declaration (names, order and types) and fails on a
mismatch, so a changed export never silently flows into the marts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer", T.StringType()),
    T.StructField("goods", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("amt", T.DoubleType()),
    T.StructField("regular", T.IntegerType()),
    T.StructField("regular_sales", T.StringType()),
    T.StructField("order_dt", T.TimestampNTZType()),
    T.StructField("ship_dt", T.TimestampNTZType()),
    T.StructField("cancel_dt", T.TimestampNTZType()),
    T.StructField("return_dt", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("devicetype", T.StringType()),
    T.StructField("promotion_code", T.StringType()),
    T.StructField("coupon_event", T.StringType()),
    T.StructField("cancel_reason", T.StringType()),
    T.StructField("noshi_purpose_name", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ORDER_LINE_CHANGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("ship_dt", T.TimestampNTZType()),
    T.StructField("cancel_dt", T.TimestampNTZType()),
    T.StructField("return_dt", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("birth", T.DateType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("skin_trouble", T.StringType()),
    T.StructField("point", T.LongType()),
    T.StructField("expires_dt", T.DateType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

GOODS_WORK = T.StructType([
    T.StructField("goods", T.StringType()),
    T.StructField("category_large", T.StringType()),
    T.StructField("category_medium", T.StringType()),
    T.StructField("category_detail", T.StringType()),
    T.StructField("category_line", T.StringType()),
    T.StructField("product_kbn", T.StringType()),
    T.StructField("regular_flg", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", T.IntegerType()),
    T.StructField("released_on", T.DateType()),
])

REGULARS = T.StructType([
    T.StructField("regular_sales", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("goods", T.StringType()),
    T.StructField("create_dt", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
    T.StructField("cycle_days", T.IntegerType()),
    T.StructField("next_ship_date", T.DateType()),
])

COUPONS = T.StructType([
    T.StructField("coupon", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("coupon_event", T.StringType()),
    T.StructField("coupon_event_name", T.StringType()),
    T.StructField("discount_yen", T.IntegerType()),
    T.StructField("s_dt", T.DateType()),
    T.StructField("f_dt", T.DateType()),
    T.StructField("expires_dt", T.DateType()),
    T.StructField("used", T.BooleanType()),
    T.StructField("issued_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_line_changes": ORDER_LINE_CHANGES,
    "customers": CUSTOMERS,
    "goods_work": GOODS_WORK,
    "regulars": REGULARS,
    "coupons": COUPONS,
}


class SchemaMismatch(ValueError):
    """An export's columns or types differ from its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names, order and types."""
    found, wanted = _shape(df.schema), _shape(declared)
    if found != wanted:
        missing = [c for c in wanted if c not in found]
        extra = [c for c in found if c not in wanted]
        raise SchemaMismatch(f"{name}: schema differs from the declaration; "
                             f"missing or changed {missing}, unexpected {extra}")
    return df


def check_every_file(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Fail if any of the export's files lacks a column, has one more, or stores another type.

    Spark takes the schema of one file for all. Here tasks read the footers,
    so many files are checked at once; the first few that differ are named.
    """
    wanted = sorted(_shape(declared))

    def differing(batches):
        import pyarrow as pa
        from pyarrow import fs
        from pyarrow import parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                system, inner = fs.FileSystem.from_uri(path)
                if sorted(_shape(from_arrow_schema(pq.read_schema(inner, filesystem=system), prefer_timestamp_ntz=True))) != wanted:
                    found.append(path)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["path"])

    spark, files = df.sparkSession, df.inputFiles()
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(max(1, tasks))
    bad = [r["path"] for r in paths.mapInArrow(differing, "path string").limit(5).collect()]
    if bad:
        raise SchemaMismatch(f"{name}: files whose columns or types differ from the declaration: {bad}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export from ``root`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, SCHEMAS[name], name)


@dataclass(frozen=True)
class Sources:
    """The shop exports as lazy DataFrames (nothing is read until an action)."""

    order_lines: DataFrame
    order_line_changes: DataFrame
    customers: DataFrame
    goods_work: DataFrame
    regulars: DataFrame
    coupons: DataFrame


def scan_sources(spark: SparkSession, root: str) -> Sources:
    """Read all six exports found under ``root``, each checked against its schema."""
    return Sources(**{name: read_table(spark, root, name) for name in SCHEMAS})
