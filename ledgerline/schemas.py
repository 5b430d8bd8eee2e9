"""Typed schemas of the raw store, the silver entities and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def _struct(spec: str) -> StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


RAW_EVENT = _struct(
    "doc_id string, event_id string, event_type string, event_time string, vendor string, "
    "payload string, ingested_at timestamp"
)

FEED_LINE = _struct("source_file string, line_no bigint, feed_date date, line string")
FEED_STAGING = _struct(
    "source_file string, line_no bigint, feed_date date, verdict string, line string, event_id string, "
    "event_type string, event_time string, vendor string, payload string, ingested_at timestamp"
)
QUARANTINE = _struct("source_file string, line_no bigint, feed_date date, line string, reason string")

BOOTSTRAP_RECORD = _struct("export_file string, position bigint, record string")

ORDERS = _struct(
    "order_id string, customer_id string, vendor_id string, status string, gross_amount double, "
    "currency string, created_at timestamp, updated_at timestamp, _ingested_at timestamp"
)
PAYMENTS = _struct(
    "payment_id string, order_id string, vendor_id string, status string, amount double, currency string, "
    "payment_method string, attempted_at timestamp, _ingested_at timestamp"
)
REFUNDS = _struct(
    "refund_id string, order_id string, payment_id string, vendor_id string, amount double, currency string, "
    "reason string, refunded_at timestamp, _ingested_at timestamp"
)
SHIPMENTS = _struct(
    "shipment_id string, order_id string, vendor_id string, status string, carrier string, "
    "dispatched_at timestamp, delivered_at timestamp, _ingested_at timestamp"
)

DAILY_SUMMARY = _struct(
    "report_date date, vendor_id string, total_orders bigint, gross_revenue double, total_refunds double, "
    "net_revenue double, successful_payments bigint, failed_payments bigint, _computed_at timestamp"
)

ORDER_ITEMS = _struct(
    "order_id string, item_no bigint, vendor_id string, product_id string, quantity double, unit_price double, "
    "line_amount double"
)

DIM_DATE = _struct(
    "date_key date, day_of_week string, week_number bigint, month bigint, month_name string, "
    "quarter bigint, year bigint, is_weekend boolean"
)
DIM_CUSTOMER = _struct(
    "customer_id string, first_order_date timestamp, customer_name string, email string, country string"
)
DIM_VENDOR = _struct("vendor_id string, vendor_name string, country string, category string")
DIM_PRODUCT = _struct(
    "product_id string, product_name string, category string, vendor_id string, unit_price double"
)

LOAD_MARKS = _struct("entity string, high_water timestamp")

DQ_REPORT = StructType(
    [
        StructField("generated_at", TimestampType()),
        StructField("events_by_type", MapType(StringType(), LongType())),
        StructField("paid_orders_without_payment", LongType()),
        StructField("refunds_without_orders", LongType()),
        StructField(
            "payment_success_rate_by_vendor",
            ArrayType(
                StructType(
                    [StructField("vendor_id", StringType()), StructField("success_rate_pct", DoubleType())]
                )
            ),
        ),
        StructField("late_refunds", LongType()),
        StructField("errors", MapType(StringType(), StringType())),
    ]
)

# The star schema: table name -> (schema, key columns that must never be null).
WAREHOUSE = {
    "dim_date": (DIM_DATE, ["date_key"]),
    "dim_customer": (DIM_CUSTOMER, ["customer_id"]),
    "dim_vendor": (DIM_VENDOR, ["vendor_id"]),
    "dim_product": (DIM_PRODUCT, ["product_id"]),
    "fact_orders": (ORDERS, ["order_id"]),
    "fact_payments": (PAYMENTS, ["payment_id"]),
    "fact_refunds": (REFUNDS, ["refund_id"]),
    "fact_shipments": (SHIPMENTS, ["shipment_id"]),
    "fact_order_daily": (DAILY_SUMMARY, ["report_date"]),
}

ENTITY_SCHEMAS = {"orders": ORDERS, "payments": PAYMENTS, "refunds": REFUNDS, "shipments": SHIPMENTS}
ENTITY_KEYS = {"orders": "order_id", "payments": "payment_id", "refunds": "refund_id", "shipments": "shipment_id"}

def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: columns in order, cast to their types, missing ones null."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
