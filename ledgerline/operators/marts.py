"""Reporting marts over the warehouse facts: daily revenue, mixes, scorecards.

Every mart aggregates each fact table on its own first and joins the small
aggregates afterwards, so a join never multiplies fact rows. Money is summed
through a decimal type and cast back to double, so the result does not depend
on the order in which partitions are combined.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.timestamps import timestamp_literal

MONEY = "decimal(38,6)"
# Amounts from here on are summed as doubles: a decimal sum could not hold them.
HUGE_AMOUNT = 1e20


def money_sum(col: Column | str) -> Column:
    """Exact sum of a double amount column; nulls skipped, null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    ordinary = F.abs(c) < F.lit(HUGE_AMOUNT)
    exact = F.sum(F.when(ordinary, c.try_cast(MONEY))).cast("double")
    huge = F.sum(F.when(~ordinary, c))
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)


def is_status(status: Column, value: str, case_sensitive: bool = False) -> Column:
    return (status == F.lit(value)) if case_sensitive else (F.lower(status) == F.lit(value))


def in_day_range(ts: Column, start: date | None, end: date | None) -> Column:
    """``start <= date(ts) <= end`` written on the timestamp itself, so Parquet can skip row groups."""
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= timestamp_literal(datetime(start.year, start.month, start.day)))
    if end is not None:
        nxt = end + timedelta(days=1)
        cond = cond & (ts < timestamp_literal(datetime(nxt.year, nxt.month, nxt.day)))
    return cond


# -- daily building blocks -----------------------------------------------------------


def daily_orders(orders: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Orders and gross amount per creation day and vendor, any status."""
    return (
        orders.where(in_day_range(F.col("created_at"), start, end))
        .groupBy(F.to_date("created_at").alias("report_date"), "vendor_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("gross_amount").alias("gross_revenue"))
    )


def daily_orders_by_currency(orders: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Orders and gross amount per creation day, vendor and (upper-cased, trimmed) currency."""
    return (
        orders.where(in_day_range(F.col("created_at"), start, end))
        .groupBy(
            F.to_date("created_at").alias("report_date"),
            "vendor_id",
            F.upper(F.trim(F.col("currency"))).alias("currency"),
        )
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("gross_amount").alias("gross_amount"))
    )


def daily_refunds(refunds: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Refund amount per refund day and vendor."""
    return (
        refunds.where(in_day_range(F.col("refunded_at"), start, end))
        .groupBy(F.to_date("refunded_at").alias("report_date"), "vendor_id")
        .agg(money_sum("amount").alias("total_refunds"))
    )


def daily_payments(
    payments: DataFrame, start: date | None = None, end: date | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Successful and failed payment counts per attempt day and vendor."""
    status = F.col("status")
    return (
        payments.where(in_day_range(F.col("attempted_at"), start, end))
        .groupBy(F.to_date("attempted_at").alias("report_date"), "vendor_id")
        .agg(
            F.count_if(is_status(status, "success", case_sensitive)).alias("successful_payments"),
            F.count_if(is_status(status, "failed", case_sensitive)).alias("failed_payments"),
        )
    )


def daily_summary(
    orders: DataFrame,
    refunds: DataFrame,
    payments: DataFrame,
    start: date | None,
    end: date | None,
    run_ts: datetime,
    case_sensitive: bool = False,
) -> DataFrame:
    """Daily revenue per (report_date, vendor_id) with at least one order created that day.

    Refund and payment measures are joined on equal day and vendor; a null
    vendor never matches them, and refunds on days without orders appear
    nowhere. Missing measures are 0; net revenue is gross minus refunds.
    """
    keys = ["report_date", "vendor_id"]
    summary = (
        daily_orders(orders, start, end)
        .join(daily_refunds(refunds, start, end), keys, "left")
        .join(daily_payments(payments, start, end, case_sensitive), keys, "left")
    )
    total_refunds = F.coalesce(F.col("total_refunds"), F.lit(0.0))
    return summary.select(
        "report_date",
        "vendor_id",
        "total_orders",
        "gross_revenue",
        total_refunds.alias("total_refunds"),
        (F.col("gross_revenue").cast(MONEY) - total_refunds.cast(MONEY)).cast("double").alias("net_revenue"),
        F.coalesce(F.col("successful_payments"), F.lit(0)).cast("bigint").alias("successful_payments"),
        F.coalesce(F.col("failed_payments"), F.lit(0)).cast("bigint").alias("failed_payments"),
        timestamp_literal(run_ts).alias("_computed_at"),
    )


# -- exchange rates ------------------------------------------------------------------


def fx_daily_filled(fx: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last rate, the latest rate carried forward.

    The calendar has one row per day of the series, so the ordered window
    that carries rates forward runs over a few thousand rows at most,
    independent of the size of any fact table.
    """
    bounds = fx.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("rate_date"))
    joined = calendar.join(fx.select("rate_date", F.col("usdngn").alias("known")), "rate_date", "left")
    carried = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "rate_date",
        F.last("known", ignorenulls=True).over(carried).cast("bigint").alias("usdngn"),
        F.col("known").isNull().alias("is_filled"),
    )


def rate_per_day(days: DataFrame, fx: DataFrame) -> DataFrame:
    """(report_date, usdngn) for each distinct day in ``days``.

    The rate is the latest on or before the day, or the earliest rate for
    days before the series. ``days`` holds distinct calendar days only, so
    the ordered window stays small whatever the data volume.
    """
    rates = fx.select(F.col("rate_date").alias("report_date"), F.col("usdngn").alias("known"))
    wanted = days.select("report_date").distinct().withColumn("known", F.lit(None).cast("bigint"))
    timeline = rates.unionByName(wanted.join(rates.select("report_date"), "report_date", "left_anti"))
    before = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = F.min_by("known", F.when(F.col("known").isNotNull(), F.col("report_date"))).over(
        Window.partitionBy(F.lit(1))
    )
    filled = timeline.select(
        "report_date",
        F.coalesce(F.last("known", ignorenulls=True).over(before), earliest).alias("usdngn"),
    )
    return filled.join(wanted.select("report_date"), "report_date", "left_semi")


def daily_summary_ngn(
    orders: DataFrame,
    refunds: DataFrame,
    payments: DataFrame,
    fx: DataFrame,
    start: date | None,
    end: date | None,
    run_ts: datetime,
) -> DataFrame:
    """The daily summary with USD amounts converted to NGN at each day's carried-forward rate.

    Amounts are split into USD and other per (day, vendor) before any join;
    only the per-day totals meet the rate table.
    """
    keys = ["report_date", "vendor_id"]
    usd = F.upper(F.col("currency")) == F.lit("USD")

    def split(df: DataFrame, ts: str, amount: str, prefix: str) -> DataFrame:
        return (
            df.where(in_day_range(F.col(ts), start, end))
            .groupBy(F.to_date(ts).alias("report_date"), "vendor_id")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_rows"),
                F.sum(F.when(usd, F.col(amount).cast(MONEY))).alias(f"{prefix}_usd"),
                F.sum(F.when(~usd | F.col("currency").isNull(), F.col(amount).cast(MONEY))).alias(f"{prefix}_ngn"),
            )
        )

    o = split(orders, "created_at", "gross_amount", "o")
    r = split(refunds, "refunded_at", "amount", "r")
    days = o.select("report_date").unionByName(r.select("report_date"))
    rates = rate_per_day(days, fx)

    def converted(usd_col: str, ngn_col: str) -> Column:
        usd_part = F.col(usd_col) * F.col("usdngn").cast(MONEY)
        both_null = F.col(usd_col).isNull() & F.col(ngn_col).isNull()
        total = F.coalesce(usd_part, F.lit(0).cast(MONEY)) + F.coalesce(F.col(ngn_col), F.lit(0).cast(MONEY))
        return F.when(~both_null, total).cast("double")

    o_conv = o.join(rates, "report_date", "left").select(
        *keys, F.col("o_rows").alias("total_orders"), converted("o_usd", "o_ngn").alias("gross_revenue")
    )
    r_conv = r.join(rates, "report_date", "left").select(
        *keys, converted("r_usd", "r_ngn").alias("total_refunds")
    )
    summary = o_conv.join(r_conv, keys, "left").join(daily_payments(payments, start, end), keys, "left")
    total_refunds = F.coalesce(F.col("total_refunds"), F.lit(0.0))
    return summary.select(
        "report_date",
        "vendor_id",
        "total_orders",
        "gross_revenue",
        total_refunds.alias("total_refunds"),
        (F.col("gross_revenue").cast(MONEY) - total_refunds.cast(MONEY)).cast("double").alias("net_revenue"),
        F.coalesce(F.col("successful_payments"), F.lit(0)).cast("bigint").alias("successful_payments"),
        F.coalesce(F.col("failed_payments"), F.lit(0)).cast("bigint").alias("failed_payments"),
        timestamp_literal(run_ts).alias("_computed_at"),
    )


# -- mixes and scorecards --------------------------------------------------------------


def _share_of_vendor(count_col: str) -> Column:
    per_vendor = F.sum(count_col).over(Window.partitionBy("vendor_id"))
    return (F.lit(100.0) * F.col(count_col) / per_vendor).alias("share_pct")


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Order counts and gross per vendor and status (trimmed, lower-cased)."""
    return orders.groupBy("vendor_id", F.lower(F.trim(F.col("status"))).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("gross_amount").alias("gross_amount")
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments per vendor and method, with success counts and the method's share of the vendor."""
    mix = payments.groupBy("vendor_id", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(is_status(F.col("status"), "success")).alias("successful"),
    )
    return mix.select("vendor_id", "payment_method", "payments", "successful", _share_of_vendor("payments"))


def refund_reason_mix(refunds: DataFrame) -> DataFrame:
    """Refund counts and amounts per vendor and exact reason, with the reason's share of the vendor."""
    mix = refunds.groupBy("vendor_id", "reason").agg(
        F.count(F.lit(1)).alias("refunds"), money_sum("amount").alias("total_amount")
    )
    return mix.select("vendor_id", "reason", "refunds", "total_amount", _share_of_vendor("refunds"))


def vendor_scorecard(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per vendor seen in any fact table: orders, gross, refunds, payments, success rate.

    Each table is aggregated per vendor, the three aggregates are stacked and
    summed again per vendor: no join, and a null vendor is simply a group.
    """
    zero_d = F.lit(0).cast(MONEY)
    o = orders.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("gross_amount").cast(MONEY)), zero_d).alias("gross"),
    )
    r = refunds.groupBy("vendor_id").agg(F.coalesce(F.sum(F.col("amount").cast(MONEY)), zero_d).alias("refunded"))
    p = payments.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(is_status(F.col("status"), "success")).alias("successes")
    )
    stacked = (
        o.select("vendor_id", "orders", "gross", F.lit(0).cast(MONEY).alias("refunded"),
                 F.lit(0).cast("bigint").alias("payments"), F.lit(0).cast("bigint").alias("successes"))
        .unionByName(r.select("vendor_id", F.lit(0).cast("bigint").alias("orders"), zero_d.alias("gross"),
                              "refunded", F.lit(0).cast("bigint").alias("payments"),
                              F.lit(0).cast("bigint").alias("successes")))
        .unionByName(p.select("vendor_id", F.lit(0).cast("bigint").alias("orders"), zero_d.alias("gross"),
                              zero_d.alias("refunded"), "payments", "successes"))
    )
    card = stacked.groupBy("vendor_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("gross").alias("gross"),
        F.sum("refunded").alias("refunded"),
        F.sum("payments").alias("payments"),
        F.sum("successes").alias("successes"),
    )
    return card.select(
        "vendor_id",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("gross").cast("double").alias("gross_revenue"),
        F.col("refunded").cast("double").alias("total_refunds"),
        F.col("payments").cast("bigint").alias("payments"),
        F.when(
            F.col("payments") > 0, F.round(F.lit(100.0) * F.col("successes") / F.col("payments"), 2)
        ).alias("success_rate_pct"),
    )


def order_lifecycle(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """One row per warehouse order with its payments, refunds and shipments rolled up."""
    p = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(is_status(F.col("status"), "success"), F.col("amount").cast(MONEY))).alias("paid"),
    )
    r = refunds.groupBy("order_id").agg(F.sum(F.col("amount").cast(MONEY)).alias("refunded"))
    s = shipments.groupBy("order_id").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.max(
            (F.col("delivered_at").isNotNull() | (F.lower(F.col("status")) == F.lit("delivered"))).cast("int")
        ).alias("delivered_flag"),
    )
    joined = (
        orders.select("order_id", "status", "gross_amount")
        .join(p, "order_id", "left")
        .join(r, "order_id", "left")
        .join(s, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "status",
        "gross_amount",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("paid"), F.lit(0).cast(MONEY)).cast("double").alias("paid_amount"),
        F.coalesce(F.col("refunded"), F.lit(0).cast(MONEY)).cast("double").alias("refunded_amount"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
        F.coalesce(F.col("delivered_flag") == 1, F.lit(False)).alias("delivered"),
    )


def refund_reconciliation(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose refunds exceed what was successfully paid for them."""
    r = (
        refunds.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("refunded"))
    )
    p = (
        payments.where(is_status(F.col("status"), "success"))
        .groupBy("order_id")
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("paid"))
    )
    joined = r.join(p, "order_id", "left").withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast(MONEY)))
    over = joined.where(F.col("refunded") > F.col("paid"))
    return over.select(
        "order_id",
        F.col("paid").cast("double").alias("paid_amount"),
        F.col("refunded").cast("double").alias("refunded_amount"),
        (F.col("refunded") - F.col("paid")).cast("double").alias("excess"),
    )


# -- SQL statements of the results ------------------------------------------------------
# DuckDB statements of what the marts above return over the whole warehouse
# (no date bound), with the facts registered as views under their table names.
# ``{run_ts}`` stands for the run time literal. Tests compare the marts with them.

_DAY = "CAST(({col} AT TIME ZONE 'UTC') AS DATE)"

DAILY_ORDERS_SQL = f"""
SELECT {_DAY.format(col='created_at')} AS report_date, vendor_id,
       COUNT(*)::BIGINT AS total_orders, SUM(gross_amount) AS gross_revenue
FROM fact_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_ORDERS_BY_CURRENCY_SQL = f"""
SELECT {_DAY.format(col='created_at')} AS report_date, vendor_id, UPPER(TRIM(currency)) AS currency,
       COUNT(*)::BIGINT AS total_orders, SUM(gross_amount) AS gross_amount
FROM fact_orders WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_REFUNDS_SQL = f"""
SELECT {_DAY.format(col='refunded_at')} AS report_date, vendor_id, SUM(amount) AS total_refunds
FROM fact_refunds WHERE refunded_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_PAYMENTS_SQL = f"""
SELECT {_DAY.format(col='attempted_at')} AS report_date, vendor_id,
       COUNT(*) FILTER (WHERE LOWER(status) = 'success')::BIGINT AS successful_payments,
       COUNT(*) FILTER (WHERE LOWER(status) = 'failed')::BIGINT AS failed_payments
FROM fact_payments WHERE attempted_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = f"""
WITH o AS ({DAILY_ORDERS_SQL}), r AS ({DAILY_REFUNDS_SQL}), p AS ({DAILY_PAYMENTS_SQL})
SELECT o.report_date, o.vendor_id, o.total_orders, o.gross_revenue,
       COALESCE(r.total_refunds, 0.0) AS total_refunds,
       o.gross_revenue - COALESCE(r.total_refunds, 0.0) AS net_revenue,
       COALESCE(p.successful_payments, 0)::BIGINT AS successful_payments,
       COALESCE(p.failed_payments, 0)::BIGINT AS failed_payments,
       TIMESTAMP '{{run_ts}}' AS _computed_at
FROM o LEFT JOIN r ON o.report_date = r.report_date AND o.vendor_id = r.vendor_id
       LEFT JOIN p ON o.report_date = p.report_date AND o.vendor_id = p.vendor_id
"""

ORDER_STATUS_MIX_SQL = """
SELECT vendor_id, LOWER(TRIM(status)) AS status, COUNT(*)::BIGINT AS orders, SUM(gross_amount) AS gross_amount
FROM fact_orders GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT vendor_id, payment_method, COUNT(*)::BIGINT AS payments,
       COUNT(*) FILTER (WHERE LOWER(status) = 'success')::BIGINT AS successful,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY vendor_id) AS share_pct
FROM fact_payments GROUP BY 1, 2
"""

REFUND_REASON_MIX_SQL = """
SELECT vendor_id, reason, COUNT(*)::BIGINT AS refunds, SUM(amount) AS total_amount,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY vendor_id) AS share_pct
FROM fact_refunds GROUP BY 1, 2
"""

VENDOR_SCORECARD_SQL = """
WITH v AS (SELECT vendor_id FROM fact_orders UNION SELECT vendor_id FROM fact_payments
           UNION SELECT vendor_id FROM fact_refunds),
o AS (SELECT vendor_id, COUNT(*) AS n, SUM(gross_amount) AS g FROM fact_orders GROUP BY 1),
r AS (SELECT vendor_id, SUM(amount) AS a FROM fact_refunds GROUP BY 1),
p AS (SELECT vendor_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE LOWER(status) = 'success') AS s
      FROM fact_payments GROUP BY 1)
SELECT v.vendor_id, COALESCE(o.n, 0)::BIGINT AS orders, COALESCE(o.g, 0.0) AS gross_revenue,
       COALESCE(r.a, 0.0) AS total_refunds, COALESCE(p.n, 0)::BIGINT AS payments,
       CASE WHEN COALESCE(p.n, 0) > 0 THEN ROUND(100.0 * p.s / p.n, 2) END AS success_rate_pct
FROM v LEFT JOIN o ON v.vendor_id IS NOT DISTINCT FROM o.vendor_id
       LEFT JOIN r ON v.vendor_id IS NOT DISTINCT FROM r.vendor_id
       LEFT JOIN p ON v.vendor_id IS NOT DISTINCT FROM p.vendor_id
"""

ORDER_LIFECYCLE_SQL = """
WITH p AS (SELECT order_id, COUNT(*) AS n, SUM(amount) FILTER (WHERE LOWER(status) = 'success') AS paid
           FROM fact_payments GROUP BY 1),
r AS (SELECT order_id, SUM(amount) AS a FROM fact_refunds GROUP BY 1),
s AS (SELECT order_id, COUNT(DISTINCT shipment_id) AS n,
             BOOL_OR(delivered_at IS NOT NULL OR LOWER(status) = 'delivered') AS d
      FROM fact_shipments GROUP BY 1)
SELECT o.order_id, o.status, o.gross_amount, COALESCE(p.n, 0)::BIGINT AS payments,
       COALESCE(p.paid, 0.0) AS paid_amount, COALESCE(r.a, 0.0) AS refunded_amount,
       COALESCE(s.n, 0)::BIGINT AS shipments, COALESCE(s.d, FALSE) AS delivered
FROM fact_orders o LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN s USING (order_id)
"""

REFUND_RECONCILIATION_SQL = """
WITH r AS (SELECT order_id, SUM(amount) AS refunded FROM fact_refunds WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, SUM(amount) AS paid FROM fact_payments WHERE LOWER(status) = 'success' GROUP BY 1)
SELECT r.order_id, COALESCE(p.paid, 0.0) AS paid_amount, r.refunded AS refunded_amount,
       r.refunded - COALESCE(p.paid, 0.0) AS excess
FROM r LEFT JOIN p USING (order_id) WHERE r.refunded > COALESCE(p.paid, 0.0)
"""

FX_DAILY_FILLED_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS rate_date
             FROM range((SELECT MIN(rate_date) FROM fx_rates)::TIMESTAMP,
                        (SELECT MAX(rate_date) FROM fx_rates)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT cal.rate_date,
       (SELECT f.usdngn FROM fx_rates f WHERE f.rate_date <= cal.rate_date ORDER BY f.rate_date DESC LIMIT 1)
         AS usdngn,
       NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.rate_date = cal.rate_date) AS is_filled
FROM cal
"""

DAILY_SUMMARY_NGN_SQL = f"""
WITH rate_days AS (
  SELECT d.day, COALESCE(
    (SELECT f.usdngn FROM fx_rates f WHERE f.rate_date <= d.day ORDER BY f.rate_date DESC LIMIT 1),
    (SELECT f.usdngn FROM fx_rates f ORDER BY f.rate_date LIMIT 1)) AS usdngn
  FROM (SELECT DISTINCT {_DAY.format(col='created_at')} AS day FROM fact_orders WHERE created_at IS NOT NULL
        UNION SELECT DISTINCT {_DAY.format(col='refunded_at')} FROM fact_refunds WHERE refunded_at IS NOT NULL) d),
o AS (SELECT {_DAY.format(col='created_at')} AS report_date, vendor_id, COUNT(*)::BIGINT AS total_orders,
             SUM(CASE WHEN UPPER(currency) = 'USD' THEN gross_amount * r.usdngn ELSE gross_amount END) AS gross_revenue
      FROM fact_orders JOIN rate_days r ON r.day = {_DAY.format(col='created_at')}
      WHERE created_at IS NOT NULL GROUP BY 1, 2),
rf AS (SELECT {_DAY.format(col='refunded_at')} AS report_date, vendor_id,
              SUM(CASE WHEN UPPER(currency) = 'USD' THEN amount * r.usdngn ELSE amount END) AS total_refunds
       FROM fact_refunds JOIN rate_days r ON r.day = {_DAY.format(col='refunded_at')}
       WHERE refunded_at IS NOT NULL GROUP BY 1, 2),
p AS ({DAILY_PAYMENTS_SQL})
SELECT o.report_date, o.vendor_id, o.total_orders, o.gross_revenue,
       COALESCE(rf.total_refunds, 0.0) AS total_refunds,
       o.gross_revenue - COALESCE(rf.total_refunds, 0.0) AS net_revenue,
       COALESCE(p.successful_payments, 0)::BIGINT AS successful_payments,
       COALESCE(p.failed_payments, 0)::BIGINT AS failed_payments,
       TIMESTAMP '{{run_ts}}' AS _computed_at
FROM o LEFT JOIN rf ON o.report_date = rf.report_date AND o.vendor_id = rf.vendor_id
       LEFT JOIN p ON o.report_date = p.report_date AND o.vendor_id = p.vendor_id
"""
