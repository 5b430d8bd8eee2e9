"""Star-schema dimensions built from normalised orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas

# Calendar covered by the date dimension.
DIM_DATE_START = date(2023, 1, 1)
DIM_DATE_END = date(2026, 12, 31)

# The placeholder product member: id, name, category, vendor, unit price.
UNKNOWN_PRODUCT = ("UNKNOWN", "Unknown product", "N/A", None, 0.0)


def dim_date(spark: SparkSession, start: date = DIM_DATE_START, end: date = DIM_DATE_END) -> DataFrame:
    """One row per day: day name, ISO week, month, month name, quarter, year, weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.weekofyear(d).cast("bigint").alias("week_number"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_customer(orders: DataFrame) -> DataFrame:
    """Each non-null customer_id with the earliest created_at of its orders."""
    firsts = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_date")
    )
    return schemas.conform(firsts, schemas.DIM_CUSTOMER)


def dim_vendor(orders: DataFrame) -> DataFrame:
    """Each distinct non-null vendor_id; its name is its id."""
    vendors = orders.where(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
    return schemas.conform(vendors.withColumn("vendor_name", F.col("vendor_id")), schemas.DIM_VENDOR)


def dim_product(spark: SparkSession) -> DataFrame:
    """The single placeholder product member."""
    return spark.createDataFrame([UNKNOWN_PRODUCT], schemas.DIM_PRODUCT)
