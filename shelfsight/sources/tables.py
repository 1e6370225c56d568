"""Input schemas and readers.

Every input is read with a declared schema, and a file that lacks one of its
columns is refused, so a drifted file fails loudly instead of silently
changing types or reading as NULL. Readers take a folder that holds one
Parquet dataset per table (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("management_group_id", T.IntegerType()),
        T.StructField("first_category_id", T.IntegerType()),
        T.StructField("second_category_id", T.IntegerType()),
        T.StructField("third_category_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("dt", T.StringType()),
        T.StructField("sale_amount", T.DoubleType()),
        T.StructField("hours_sale", T.ArrayType(T.DoubleType())),
        T.StructField("stock_hour6_22_cnt", T.IntegerType()),
        T.StructField("hours_stock_status", T.ArrayType(T.IntegerType())),
        T.StructField("discount", T.DoubleType()),
        T.StructField("holiday_flag", T.IntegerType()),
        T.StructField("activity_flag", T.IntegerType()),
        T.StructField("precpt", T.DoubleType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_wind_level", T.DoubleType()),
    ]
)

BASKET_SCHEMAS = {
    "departments": T.StructType(
        [T.StructField("department_id", T.IntegerType()), T.StructField("department", T.StringType())]
    ),
    "aisles": T.StructType([T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())]),
    "products": T.StructType(
        [
            T.StructField("product_id", T.IntegerType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("aisle_id", T.IntegerType()),
            T.StructField("department_id", T.IntegerType()),
        ]
    ),
    "basket_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("eval_set", T.StringType()),
            T.StructField("order_number", T.IntegerType()),
            T.StructField("order_dow", T.ShortType()),
            T.StructField("order_hour_of_day", T.ShortType()),
            T.StructField("days_since_prior_order", T.DoubleType()),
        ]
    ),
    "order_products_prior": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("add_to_cart_order", T.ShortType()),
            T.StructField("reordered", T.ShortType()),
        ]
    ),
}
BASKET_SCHEMAS["order_products_train"] = BASKET_SCHEMAS["order_products_prior"]

# Dependency order for loading: parents before children.
BASKET_TABLES = (
    "departments",
    "aisles",
    "products",
    "basket_orders",
    "order_products_prior",
    "order_products_train",
)

FORM_SCHEMAS = {
    "stock_update_forms": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("dt", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("sale_amount", T.StringType()),
            T.StructField("stock_status", T.StringType()),
            T.StructField("discount", T.StringType()),
            T.StructField("holiday_flag", T.StringType()),
            T.StructField("activity_flag", T.StringType()),
            T.StructField("notes", T.StringType()),
        ]
    ),
    "decision_forms": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("decision_date", T.DateType()),
            T.StructField("recommended_qty", T.DoubleType()),
            T.StructField("approved_qty", T.DoubleType()),
            T.StructField("decision_status", T.StringType()),
            T.StructField("decision_notes", T.StringType()),
            T.StructField("decided_by", T.StringType()),
        ]
    ),
    "alert_action_forms": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("alert_severity", T.StringType()),
            T.StructField("action_status", T.StringType()),
            T.StructField("resolution_notes", T.StringType()),
        ]
    ),
}

STOCK_SCHEMAS = {
    "stock_on_hand": T.StructType(
        [
            T.StructField("count_id", T.LongType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("dt", T.DateType()),
            T.StructField("on_hand_qty", T.DoubleType()),
            T.StructField("on_order_qty", T.DoubleType()),
        ]
    ),
    "lead_times": T.StructType(
        [
            T.StructField("lead_time_id", T.LongType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("supplier_id", T.LongType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("lead_time_days", T.IntegerType()),
        ]
    ),
}

ALL_SCHEMAS = {"retail_train": RETAIL_SCHEMA, "retail_eval": RETAIL_SCHEMA, **BASKET_SCHEMAS, **FORM_SCHEMAS, **STOCK_SCHEMAS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns in declared order)."""
    schema = ALL_SCHEMAS[name]
    present = set(read_as_stored(spark, data_dir, name).columns)
    missing = [c for c in schema.names if c not in present]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with the schema stored in its files (for catalog checks)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_basket_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six basket tables, failing before any is loaded if one is missing."""
    missing = [t for t in BASKET_TABLES if not _exists(spark, table_path(data_dir, t))]
    if missing:
        raise FileNotFoundError(f"basket tables missing: {', '.join(missing)}")
    return {t: read_table(spark, data_dir, t) for t in BASKET_TABLES}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
