"""Order, customer and attribution reports over silver orders and events.

Customer keys of orders are the trimmed customer text; attribution reports
join orders to event customers by the whole number that text holds.  Orders
are first reduced to one row per customer and date, so a customer with a huge
share of orders costs one row per day in every join and window that follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PIPELINE_TZ
from ..functions.parsing import local_date
from ..functions.ratios import safe_ratio
from ..functions.text import channel_key, strip_ws, whole_number
from ..operators.dedup import order_struct
from ..operators.ranking import rows_below
from ..operators.scalars import with_totals
from .traffic import session_carts


def _month(c):
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def revenue_of(amount: str = "total_amount"):
    """Sum of non-NULL amounts, 0 when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def keyed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose trimmed customer text is non-empty, keyed by that text."""
    key = strip_ws("customer_id")
    return orders.withColumn("customer_key", key).filter(
        F.col("customer_key").isNotNull() & (F.col("customer_key") != ""))


def daily_order_totals(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, revenue and priced orders per order date (NULL included), and
    whether events exist that day."""
    days = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced_orders"))
    seen = (events.filter(F.col("event_date").isNotNull()).select("event_date").distinct()
            .withColumn("has_events", F.lit(True)))
    return (days.join(seen, days["order_date"] == seen["event_date"], "left")
            .select("order_date", "orders", "revenue", "priced_orders",
                    F.coalesce("has_events", F.lit(False)).alias("has_events")))


def revenue_running_total(order_totals: DataFrame) -> DataFrame:
    """Cumulative orders and revenue by order date (one row per date)."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (order_totals.filter(F.col("order_date").isNotNull())
            .select("order_date",
                    F.sum("orders").over(w).cast("bigint").alias("orders_to_date"),
                    F.sum(F.coalesce("revenue", F.lit(0.0))).over(w).alias("revenue_to_date")))


def rolling_conversion_7d(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day visits, orders and rate for each dated fact row."""
    rows = fact.filter(F.col("event_date").isNotNull())
    day_no = F.datediff("event_date", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return rows.select(
        "event_date",
        F.sum("daily_visits").over(w).cast("bigint").alias("visits_7d"),
        F.sum("daily_orders").over(w).cast("bigint").alias("orders_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    ).withColumn("rate_7d", safe_ratio("orders_7d", "visits_7d")) \
        .select("event_date", "visits_7d", "orders_7d", "rate_7d", "days_present")


_PERCENTS = {"p50": 50, "p90": 90, "p99": 99}


def _priced_orders(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
                          & ~F.isnan("total_amount"))
            .select(_month("order_date").alias("month"), "total_amount"))


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Exact monthly amount percentiles: the smallest amount with at least
    p of the month's amounts at or below it.

    Amounts are counted per (month, amount) first, so the ordered window per
    month runs over distinct amounts, not over orders.
    """
    counted = (_priced_orders(orders).groupBy("month", "total_amount")
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("month").orderBy("total_amount")
    counted = counted.withColumns({
        "cum": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "orders": F.sum("n").over(Window.partitionBy("month")),
    })
    picks = []
    for name, pct in _PERCENTS.items():
        need = F.floor((F.col("orders") * pct + 99) / 100)
        picks.append(F.min(F.when(F.col("cum") >= need, F.col("total_amount"))).alias(name))
    return counted.groupBy("month").agg(F.max("orders").cast("bigint").alias("orders"), *picks)


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly amount percentiles from a one-pass quantile sketch (rank error
    at most 1/``accuracy`` of the month's orders)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (_priced_orders(orders).groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def channel_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Orders and revenue by month and channel, month subtotals, grand total."""
    rows = (orders.filter(F.col("order_date").isNotNull())
            .select(_month("order_date").alias("month"),
                    channel_key("sales_channel").alias("channel"), "total_amount"))
    return rows.rollup("month", "channel").agg(
        F.count(F.lit(1)).alias("orders"), revenue_of().alias("revenue"))


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Lifetime first/last order date, orders, revenue and AOV per customer."""
    return (keyed_orders(orders).groupBy(F.col("customer_key").alias("customer_id"))
            .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                 F.count(F.lit(1)).alias("orders"), revenue_of().alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("orders")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort ordering again per month offset."""
    active = (keyed_orders(orders).filter(F.col("order_date").isNotNull())
              .select("customer_key", _month("order_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    per = (active.join(cohorts, "customer_key")
           .groupBy("cohort_month", offset.alias("month_offset"))
           .agg(F.count(F.lit(1)).alias("customers")))
    return (per.join(sizes, "cohort_month")
            .withColumn("retention", F.col("customers") / F.col("cohort_size"))
            .select("cohort_month", "month_offset", "customers", "cohort_size", "retention"))


def customer_rfm(orders: DataFrame, as_of: dt.date | str = dt.date(2024, 6, 10)) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores.

    A score is the quintile of the customer's lowest rank position among all
    customers (5 = most recent, most frequent, highest spend), so equal values
    score equally.  Ranks come from :func:`rows_below`, not a global sort.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    base = (keyed_orders(orders)
            .filter(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
            .groupBy(F.col("customer_key").alias("customer_id"))
            .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"), revenue_of().alias("monetary")))
    base = base.cache()
    total = base.agg(F.count(F.lit(1)).alias("_customers"))
    scored = base
    for name, goodness in (("r_score", -F.col("recency_days")), ("f_score", F.col("frequency")),
                           ("m_score", F.col("monetary"))):
        ranks = rows_below(base.select(goodness.alias("g")), "g")
        scored = (scored.withColumn("_g", goodness)
                  .join(ranks.select(F.col("value").alias("_g"), F.col("below").alias(name)), "_g")
                  .drop("_g"))
    scored = with_totals(scored, total)
    score = {n: (F.floor(F.col(n) * 5 / F.col("_customers")) + 1).cast("int").alias(n)
             for n in ("r_score", "f_score", "m_score")}
    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency",
                         "monetary", *score.values())


def daily_conversion_by_channel(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, revenue and conversion per event date and channel."""
    visits = (events.filter(F.col("event_date").isNotNull())
              .groupBy("event_date", channel_key("channel").alias("channel"))
              .agg(F.count(F.lit(1)).alias("visits")))
    sold = (orders.filter(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("event_date"),
                     channel_key("sales_channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("orders"), revenue_of().alias("revenue")))
    return (visits.join(sold, ["event_date", "channel"], "left")
            .select("event_date", "channel", "visits",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
            .withColumn("conversion_rate", safe_ratio("orders", "visits")))


def buyer_conversion_daily(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each day's distinct visitors who ordered that day."""
    visitors = (events.filter(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
                .select("event_date", F.col("customer_id").cast("string").alias("cid"))
                .distinct())
    buyers = (orders.filter(F.col("order_date").isNotNull())
              .select(F.col("order_date").alias("event_date"), strip_ws("customer_id").alias("cid"))
              .filter(F.col("cid").isNotNull()).distinct().withColumn("bought", F.lit(True)))
    return (visitors.join(buyers, ["event_date", "cid"], "left").groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count("bought").alias("buyers"))
            .withColumn("buyer_rate", safe_ratio("buyers", "visitors")))


# -- attribution ------------------------------------------------------------

def attributable_orders(orders: DataFrame) -> DataFrame:
    """Dated orders whose trimmed customer text is a 32-bit whole number,
    reduced to one row per (customer, order date)."""
    return (orders.filter(F.col("order_date").isNotNull())
            .withColumn("cid", whole_number("customer_id"))
            .filter(F.col("cid").isNotNull())
            .groupBy("cid", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))


def touch_events(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("event_date").isNotNull())
            .select(F.col("customer_id").alias("cid"), "event_time", "event_date", "channel"))


def last_touch_attribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders credited to the channel of the customer's last visit on or
    before the order date ('direct' without one).

    An as-of join: each customer's last event per day is merged with the
    customer's order days in date order and carried forward; the window runs
    over day rows, bounded by the calendar, however busy a customer is.
    """
    days = attributable_orders(orders)
    last = F.min(F.struct((-F.unix_micros("event_time")).alias("t"),
                          F.col("channel").isNull().alias("cn"), F.col("channel").alias("c")))
    touch_days = (touch_events(events).groupBy("cid", "event_date").agg(last.alias("touch"))
                  .select("cid", F.col("event_date").alias("day"), F.lit(0).alias("kind"),
                          "touch", F.lit(None).cast("bigint").alias("orders"),
                          F.lit(None).cast("double").alias("revenue")))
    order_days = days.select("cid", F.col("order_date").alias("day"), F.lit(1).alias("kind"),
                             F.lit(None).cast(touch_days.schema["touch"].dataType).alias("touch"),
                             "orders", "revenue")
    w = (Window.partitionBy("cid").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (touch_days.unionByName(order_days)
               .withColumn("last_touch", F.last("touch", ignorenulls=True).over(w))
               .filter(F.col("kind") == 1))
    channel = F.when(F.col("last_touch").isNull(), F.lit("direct")) \
        .otherwise(channel_key("last_touch.c"))
    return (carried.groupBy(F.col("day").alias("order_date"), channel.alias("channel"))
            .agg(F.sum("orders").cast("bigint").alias("orders"), revenue_of("revenue").alias("revenue")))


def first_touch_attribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each customer's orders credited to the channel of their first visit."""
    days = attributable_orders(orders)
    first = (touch_events(events).groupBy("cid")
             .agg(F.min(F.struct(order_struct(["event_time", "channel"]).alias("o"),
                                 F.col("channel").alias("c"))).alias("first")))
    joined = days.join(first, "cid", "left")
    channel = F.when(F.col("first").isNull(), F.lit("direct")).otherwise(channel_key("first.c"))
    return (joined.groupBy(channel.alias("channel"))
            .agg(F.countDistinct("cid").alias("customers"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 revenue_of("revenue").alias("revenue")))


def abandoned_carts(orders: DataFrame, events: DataFrame, tz: str = PIPELINE_TZ, days: int = 1) -> DataFrame:
    """Sessions with a cart that the customer ordered nothing for, neither on its local date nor up to ``days`` later.

    Each order date is listed with the cart dates it answers, so carts are matched by equal customer
    and date.
    """
    carts = session_carts(events).withColumn("_day", local_date("cart_time", tz))
    answered = (attributable_orders(orders)
                .select(F.col("cid").alias("customer_id"),
                        F.explode(F.array(*[F.date_sub("order_date", n) for n in range(days + 1)])).alias("_day"))
                .distinct())
    return carts.join(answered, ["customer_id", "_day"], "left_anti").select(
        "customer_id", "session_start", "cart_time", "reached_checkout", "products")


def visit_to_order_lag(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders per month and days since the customer's first visit."""
    days = attributable_orders(orders)
    first = (events.filter(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
             .groupBy(F.col("customer_id").alias("cid"))
             .agg(F.min("event_date").alias("first_visit")))
    return (days.join(first, "cid")
            .filter(F.col("first_visit") <= F.col("order_date"))
            .groupBy(_month("order_date").alias("month"),
                     F.datediff("order_date", "first_visit").cast("int").alias("lag_days"))
            .agg(F.sum("orders").cast("bigint").alias("orders")))


def fact_reconciliation(events: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """One row tying the fact back to silver: visits and orders accounted for."""
    event_days = events.filter(F.col("event_date").isNotNull()).select("event_date").distinct()
    dated = orders.filter(F.col("order_date").isNotNull())
    orphan = dated.join(event_days, dated["order_date"] == event_days["event_date"], "left_anti")
    metrics = (
        events.select(F.lit("silver_events").alias("m"), F.lit(1).cast("bigint").alias("v"))
        .unionByName(orders.select(F.lit("silver_orders").alias("m"),
                                   F.lit(1).cast("bigint").alias("v")))
        .unionByName(fact.select(F.lit("fact_visits").alias("m"), F.col("daily_visits").alias("v")))
        .unionByName(fact.select(F.lit("fact_orders").alias("m"), F.col("daily_orders").alias("v")))
        .unionByName(orphan.select(F.lit("orders_without_event_day").alias("m"),
                                   F.lit(1).cast("bigint").alias("v")))
        .unionByName(orders.filter(F.col("order_date").isNull())
                     .select(F.lit("undated_orders").alias("m"), F.lit(1).cast("bigint").alias("v"))))
    names = ["silver_events", "silver_orders", "fact_visits", "fact_orders",
             "orders_without_event_day", "undated_orders"]
    return metrics.agg(*[F.coalesce(F.sum(F.when(F.col("m") == n, F.col("v"))), F.lit(0))
                         .cast("bigint").alias(n) for n in names])
