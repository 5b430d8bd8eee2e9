"""Buyers across order events, known by e-mail or customer id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.json import as_text, first_scalar, node, resolve_scalars
from ledgerline.functions.timestamps import WHITE_SPACE, parse_timestamp
from ledgerline.operators.marts import HUGE_AMOUNT, MONEY, rate_per_day
from ledgerline.operators.normalize import DOC, combine_orders_keep_non_null, order_rows, route_by_entity, with_parsed_payload
from ledgerline.specs import BUYER_EMAIL_KEYS, ORDER_ALIASES


def buyer_email(doc: Column) -> Column:
    """The first e-mail text that isn't blank, trimmed and in lower case."""
    found = []
    for key in BUYER_EMAIL_KEYS:
        text = F.when(F.schema_of_variant(node(doc, key)) == "STRING", as_text(node(doc, key)))
        found.append(F.nullif(F.lower(F.trim(text, F.lit(WHITE_SPACE))), F.lit("")))
    return F.coalesce(*found)


def buyer_of(doc: Column) -> Column:
    """Who ordered: an e-mail, else the customer id; the two kinds are never equal."""
    email, customer = buyer_email(doc), as_text(first_scalar(doc, ORDER_ALIASES["customer_id"]))
    return F.coalesce(F.concat(F.lit("e:"), email), F.concat(F.lit("c:"), customer))


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Of the buyers who first ordered in a month, how many ordered again in each later month.

    A buyer's months meet in one row after duplicates are dropped, so a buyer with very many orders costs no
    more than their months; only the counts of each cohort and month are joined after that.
    """
    events = with_parsed_payload(route_by_entity(raw, "order")).withColumn("buyer", buyer_of(F.col(DOC)))
    rows = resolve_scalars(events, DOC, {"created_at": ORDER_ALIASES["created_at"]}, ["buyer"])
    month = F.trunc(parse_timestamp(as_text(F.col("created_at"))), "month")
    months = rows.select("buyer", month.alias("month")).distinct().groupBy("buyer").agg(F.collect_set("month").alias("months"))
    ordered = months.where(F.col("buyer").isNotNull()).select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = ordered.groupBy("cohort_month", later.cast("bigint").alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention_pct", 100.0 * F.col("buyers") / F.col("cohort_size"))


def orders_with_buyers(raw: DataFrame) -> DataFrame:
    """One row per order with its known values, its buyer and what names the buyer: an email or the customer id.

    The first event that has an email decides, so each order has one buyer. Orders with neither are left out.
    """
    rows = order_rows(route_by_entity(raw, "order"), extra={"email": buyer_email(F.col(DOC))})
    orders = combine_orders_keep_non_null(rows, extra=["email"])
    buyer = F.coalesce("email", "customer_id").alias("buyer")
    kind = F.when(F.col("email").isNotNull(), "email").when(F.col("customer_id").isNotNull(), "customer_id").alias("id_kind")
    return orders.select("order_id", buyer, kind, "vendor_id", "gross_amount", "currency", "created_at").where(F.col("id_kind").isNotNull())


def buyer_profiles(orders: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per buyer: number of orders, first and last order, the vendor with most of them, and spend in NGN.

    ``orders`` comes from orders_with_buyers and is read twice. Each buyer's orders are first summed by vendor, so a
    buyer with very many orders costs no more than their vendors. USD is converted at the rate of the order's day.
    """
    day = F.to_date("created_at")
    rates = rate_per_day(orders.select(day.alias("report_date")).where(F.col("report_date").isNotNull()), fx)
    rate = F.when(F.upper("currency") == "USD", F.col("usdngn")).otherwise(F.lit(1))
    spent = orders.withColumn("report_date", day).join(rates, "report_date", "left").withColumn("spent", F.col("gross_amount") * rate)
    ordinary = F.abs("spent") < F.lit(HUGE_AMOUNT)
    by_vendor = spent.groupBy("buyer", "id_kind", "vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.sum(F.when(ordinary, F.col("spent").try_cast(MONEY))).alias("exact"),
        F.sum(F.when(~ordinary, F.col("spent"))).alias("huge"),
    )
    favourite = F.when(F.col("vendor_id").isNotNull(), F.struct((-F.col("orders")).alias("fewest"), "vendor_id"))
    return by_vendor.groupBy("buyer", "id_kind").agg(
        F.sum("orders").alias("orders"),
        F.min("first").alias("first_order_at"),
        F.max("last").alias("last_order_at"),
        F.min(favourite)["vendor_id"].alias("top_vendor"),
        (F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("huge"), F.lit(0.0))).alias("spend_ngn"),
    )
