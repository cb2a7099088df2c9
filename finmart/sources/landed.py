"""Declared schemas of the landed feeds and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable between
batches and lets Spark prune nested fields it never reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DELIVERY_LINE = (
    "struct<product:string,quantity:bigint,price:double,unit:string,"
    "productDetails:struct<name:string,category:string,branch:string,customer:string,"
    "unit:string,discounts:string>>"
)
_TIMELINE_EVENT = "struct<title:string,createdAt:timestamp_ntz,updatedAt:timestamp_ntz>"
_PROCUREMENT_LINE = (
    "struct<_id:string,productId:string,quantity:bigint,unit:string,cartProduct:struct<_id:string>,"
    "product:struct<_id:string,name:string,brand:string,category:string,actualPrice:double,"
    "discountPrice:double,slug:string,images:array<string>>>"
)

LANDED_SCHEMAS: dict[str, str] = {
    "delivery_orders": (
        "_id string, reference string, paystackReference string, customer string, branch string, "
        "user string, status string, channel string, orderType string, deliveryType string, "
        "paymentMethod string, paymentStatus string, duration string, subtotal double, "
        "deliveryFee double, serviceCharge double, discount double, totalPrice double, "
        f"products array<{_DELIVERY_LINE}>, timeline array<{_TIMELINE_EVENT}>, address string, "
        "createdAt timestamp_ntz, updatedAt timestamp_ntz"
    ),
    "delivery_customers": (
        "_id string, businessName string, firstName string, lastName string, email string, "
        "phoneNumber string, businessType string, active boolean, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "delivery_branches": (
        "_id string, name string, address string, state string, lga string, lat double, lng double, "
        "customerId string, isHeadquarters boolean, isActive boolean, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "delivery_users": (
        "_id string, firstName string, lastName string, customer string, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "menu_categories": (
        "_id string, name string, customer string, branch string, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "procurement_orders": (
        "_id string, reference string, customerId string, business string, businessName string, "
        "status string, paymentMethod string, paymentStatus string, coupon string, quantity bigint, "
        "subtotal double, deliveryFee double, serviceCharge double, discount double, totalPrice double, "
        f"additionalTotalPrice double, products array<{_PROCUREMENT_LINE}>, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz, shippedAt timestamp_ntz, deliveredAt timestamp_ntz, "
        "cancelledAt timestamp_ntz"
    ),
    "procurement_timelines": (
        "_id string, order string, title string, description string, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "procurement_customers": (
        "_id string, businessName string, canBuyOnCredit boolean, creditAccount double, verified boolean"
    ),
    "procurement_products": (
        "_id string, name string, brand string, category string, actualPrice double, "
        "discountPrice double, unit string, specialPrices array<struct<customer:string,price:double>>, "
        "images array<struct<url:string,id:string>>"
    ),
    "procurement_categories": "_id string, name string",
    "bank_transactions": (
        "id string, accountId string, amount string, fee string, type string, status string, "
        "narration string, transactionReference string, initiatedAt string, completedAt string"
    ),
    "bank_accounts": "id string, name string, currentBalance string",
    "delivery_products": (
        "_id string, name string, description string, unitPrice double, unit string, quantity bigint, "
        "inStock boolean, active boolean, customer string, branch string, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz"
    ),
    "delivery_wallets": (
        "_id string, reference string, customer string, branch string, balance double, currentBalance double, "
        "tempBalance double, active boolean, createdAt timestamp_ntz, updatedAt timestamp_ntz"
    ),
    "delivery_revenue_ledgers": (
        "_id string, amount double, description string, revenueAccount string, type string, reference string, "
        "createdAt timestamp_ntz, updatedAt timestamp_ntz"
    ),
    "gateway_pages": (
        "fetch_id bigint, endpoint string, page_no bigint, fetched_at timestamp_ntz, body string"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The landed table ``name`` as a stream source, be it one file or a folder of files.

    A stream takes a single file only as the match of a pattern, hence the braces.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_document_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a document export in JSON lines as the landed table ``name``.

    Ids are objects with an ``$oid``, times ISO text with microseconds. Fields that the table does not
    declare are dropped. A line that is no valid document stops the read, so none is lost unnoticed.
    """
    schema = LANDED_SCHEMAS[name].replace("_id string", "_id struct<`$oid`:string>", 1)
    documents = spark.read.schema(schema).options(mode="FAILFAST", timestampNTZFormat=EXPORT_TIMES).json(path)
    return documents.withColumn("_id", F.col("_id.$oid"))


class Landed:
    """Lazy accessor for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_SCHEMAS:
            return read_landed(self.spark, self.tables_dir, name)
        raise AttributeError(name)
