"""Readers for the seller's source tables, always with an explicit schema.

Reading with a declared schema keeps every job's types stable whatever the files infer, lets the
Parquet reader prune columns and push filters, and fails early when a producer changes a column.
Each table lives at ``{root}/{name}.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Derived tables materialised in this process, by application, root, version of the source files and
# name: files that arrive later make new ones.
_SNAPSHOTS: dict[tuple[str, str, str, str], DataFrame] = {}


def clear_snapshots() -> None:
    """Forget the derived tables materialised so far (the next use rebuilds them)."""
    _SNAPSHOTS.clear()


def snapshot_folder(spark: SparkSession) -> str | None:
    """Folder for this application's derived tables, inside the shared checkpoint folder that the
    session names in ``spark.checkpoint.dir``; None when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        return None
    return f"{str(configured).rstrip('/')}/snapshots/{spark.sparkContext.applicationId}"

SCHEMAS: dict[str, str] = {
    "shops": (
        "loja_id INT, empresa_id INT, brand_key STRING, shop_name STRING, active BOOLEAN, "
        "created_at TIMESTAMP"
    ),
    "export_files": (
        "file_id BIGINT, brand STRING, source_type STRING, file_name STRING, file_sha256 STRING, "
        "sheet_name STRING, headers ARRAY<STRING>, source_row_count INT, meta_lines ARRAY<STRING>, "
        "uploaded_at TIMESTAMP"
    ),
    "order_export_lines": (
        "file_id BIGINT, source_row_number INT, brand STRING, order_id STRING, order_status STRING, "
        "return_status STRING, cancel_reason STRING, order_created STRING, paid_at STRING, "
        "parent_sku STRING, sku_ref STRING, product_name STRING, variation_name STRING, "
        "quantity STRING, returned_quantity STRING, deal_price STRING, product_subtotal STRING, "
        "order_amount STRING, buyer_paid_shipping STRING, estimated_shipping STRING, "
        "reverse_shipping STRING, commission_fee_net STRING, service_fee_net STRING, "
        "buyer_username STRING, delivery_city STRING, delivery_state STRING"
    ),
    "shop_stats_rows": (
        "file_id BIGINT, source_row_number INT, brand STRING, period_label STRING, sales STRING, "
        "sales_before_discounts STRING, sales_per_order STRING, cancelled_sales STRING, "
        "refunded_sales STRING, orders STRING, product_clicks STRING, visitors STRING, "
        "cancelled_orders STRING, refunded_orders STRING, buyers STRING, new_buyers STRING, "
        "existing_buyers STRING, conversion_rate STRING, repeat_rate STRING"
    ),
    "ads_rows": (
        "file_id BIGINT, source_row_number INT, brand STRING, ad_seq INT, ad_name STRING, "
        "ad_status STRING, ad_type STRING, product_ref STRING, started_at STRING, ended_at STRING, "
        "impressions STRING, clicks STRING, conversions STRING, items_sold STRING, gmv STRING, "
        "expense STRING, roas STRING"
    ),
    "shop_orders": (
        "row_id BIGINT, marketplace_id INT, brand STRING, order_id STRING, order_status STRING, "
        "sub_total DECIMAL(14,2), total_amount DECIMAL(14,2), shipping_id BIGINT, buyer_id BIGINT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "shipments": (
        "shipment_id BIGINT, brand STRING, receiver_state STRING, shipment_status STRING, "
        "last_updated TIMESTAMP_NTZ"
    ),
    "shipment_costs": (
        "shipment_id BIGINT, brand STRING, sender_cost DECIMAL(14,2), receiver_cost DECIMAL(14,2), "
        "loaded_at TIMESTAMP"
    ),
    "brand_daily": (
        "ref_date DATE, marketplace_id INT, brand STRING, gmv DECIMAL(18,2), orders BIGINT, "
        "items_sold BIGINT, buyers BIGINT, new_buyers BIGINT, visitors BIGINT, page_views BIGINT, "
        "conversion_rate DOUBLE, canceled_orders BIGINT, returned_orders BIGINT, "
        "refunded_orders BIGINT, problem_rate DOUBLE, delivered_orders BIGINT, "
        "avg_delivery_hours DOUBLE, gmv_video DECIMAL(18,2), gmv_live DECIMAL(18,2), "
        "gmv_card DECIMAL(18,2), ad_spend DECIMAL(18,2), ad_revenue DECIMAL(18,2), "
        "ad_impressions BIGINT, ad_clicks BIGINT, total_settlement DECIMAL(18,2), "
        "total_fees DECIMAL(18,2), shipping_cost DECIMAL(18,2), loaded_at TIMESTAMP"
    ),
    "product_daily": (
        "ref_date DATE, brand STRING, product_id BIGINT, product_name STRING, gmv DECIMAL(18,2), "
        "orders BIGINT, items_sold BIGINT, gmv_video DECIMAL(18,2), gmv_live DECIMAL(18,2), "
        "gmv_product_card DECIMAL(18,2), impressions BIGINT, page_views BIGINT, "
        "problem_rate DOUBLE, rating_avg DOUBLE, total_ratings BIGINT, loaded_at TIMESTAMP"
    ),
    "creator_daily": (
        "ref_date DATE, brand STRING, creator_handle STRING, content_type STRING, "
        "gmv DECIMAL(18,2), orders BIGINT, items_sold BIGINT, views BIGINT, live_sessions INT, "
        "live_minutes INT, followers BIGINT"
    ),
    "listing_snapshot": (
        "item_id STRING, brand STRING, title STRING, category STRING, price DECIMAL(14,2), "
        "gross_revenue DECIMAL(14,2), units_sold BIGINT, visits BIGINT, ad_spend DECIMAL(14,2), "
        "ad_revenue DECIMAL(14,2), ad_roas DOUBLE, product_status STRING, curve_class STRING, "
        "snapshot_at TIMESTAMP"
    ),
    "goals": (
        "goal_id BIGINT, ref_month DATE, brand STRING, marketplace_id INT, metric_name STRING, "
        "target_value DECIMAL(18,2), source STRING, updated_at TIMESTAMP"
    ),
}

# Raw row table that holds the rows of each export file type.
ROW_TABLE_OF_TYPE: dict[str, str] = {
    "orders": "order_export_lines",
    "shop_stats": "shop_stats_rows",
    "ads": "ads_rows",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def source_version(spark: SparkSession, root: str) -> str:
    """What a root folder's files look like now: number, size and newest change. It differs after
    files arrive or are replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "absent"
    size = fs.getContentSummary(path)
    newest = max((s.getModificationTime() for s in fs.listStatus(path)), default=0)
    return f"{size.getFileCount()}-{size.getLength()}-{newest}"


class Tables:
    """Lazy, memoised access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[tuple[str, str], DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        key = (name, source_version(self.spark, self.root))
        if key not in self._cache:  # a frame keeps the file list it was made with
            self._cache[key] = read_table(self.spark, self.root, name)
        return self._cache[key]

    def derive(self, **tables: DataFrame) -> Tables:
        """A view of the same root where some tables are replaced by given DataFrames (for example
        the manifest as it stood before a date)."""
        other = Tables(self.spark, self.root)
        other._given = {**self._given, **tables}
        return other

    def snapshot(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table built once per session and written as Parquet to the shared checkpoint
        folder; later uses read it back (with column pruning and filter pushdown) instead of
        recomputing and re-planning its whole lineage, and a lost executor recomputes nothing
        upstream of it. Views made by ``derive`` never share snapshots with the plain tables."""
        folder = snapshot_folder(self.spark)
        if self._given or folder is None:
            # Without a shared folder nothing is materialised: the plan simply runs in full.
            return build()
        key = (self.spark.sparkContext.applicationId, self.root,
               source_version(self.spark, self.root), name)
        if key not in _SNAPSHOTS:
            path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            df = build()
            df.write.mode("errorifexists").parquet(path)
            _SNAPSHOTS[key] = self.spark.read.schema(df.schema).parquet(path)
        return _SNAPSHOTS[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)

    @property
    def active_shops(self) -> DataFrame:
        """Active shops: the in-scope brands and their shop ids (a small, fixed dimension)."""
        return (self.read("shops").filter(F.col("active"))
                .select(F.col("brand_key").alias("brand"), "loja_id", "empresa_id"))
