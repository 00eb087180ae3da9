"""Declared schemas and readers for the nine raw marketplace extracts.

Raw files are read with an explicit schema (no inference), so zip prefixes keep
their leading zeros and every column has the same type whatever the file
format. A folder may hold Parquet (``name.parquet``) or headed CSV
(``name.csv``); an absent table reads as ``None`` so callers can skip it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlens.session import configure

_S, _I, _D, _TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D)),
    "shop_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I),
        ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)),
    "categories": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _D)),
    "reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D),
        ("geolocation_lng", _D), ("geolocation_city", _S), ("geolocation_state", _S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

#: Tables whose fields may hold line breaks; a CSV file of theirs is read by one task.
FREE_TEXT = ("reviews",)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read one raw table with its declared schema; ``None`` when absent."""
    schema = RAW_SCHEMAS[name]
    base = source_dir.rstrip("/")
    try:
        return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    try:
        return (spark.read.schema(schema).option("header", True)
                .option("multiLine", name in FREE_TEXT).option("escape", '"')
                .option("mode", "PERMISSIVE").csv(f"{base}/{name}.csv"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    return None


class Shop:
    """Typed access to the raw marketplace tables of one source folder.

    Tables are read lazily and once per instance; nothing is scanned until an
    action runs, so Catalyst prunes columns and pushes filters into each scan.
    ``frames`` gives tables that are already at hand, such as staged copies.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 frames: dict[str, DataFrame | None] | None = None):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self._frames = dict(frames or {})

    def raw(self, name: str) -> DataFrame | None:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.source_dir, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        frame = self.raw(name)
        if frame is None:
            raise FileNotFoundError(f"raw table {name!r} is missing under {self.source_dir}")
        return frame

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")
