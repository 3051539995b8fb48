"""Schemas of the landed feeds and of the typed layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Order export fields, bound by position in every CSV file.
ORDER_FIELDS = ["order_id", "order_date", "customer_id", "sales_channel", "total_amount"]
# Page-event fields, bound by name in every JSON line.
EVENT_FIELDS = ["event_time", "customer_id", "page", "channel", "device", "session_id"]
# Key of one event: events equal on these are the same event.
EVENT_KEY = ["event_time", "customer_id", "page", "session_id"]
# Extra fields some producers add to events.
WIDENED_EVENT_FIELDS = ["referrer", "app_version"]

ORDER_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ORDER_FIELDS])
ORDER_TEXT_DDL = ", ".join(f"{n} STRING" for n in ORDER_FIELDS)

TYPED_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
])

SILVER_ORDER_SCHEMA = T.StructType(TYPED_ORDER_SCHEMA.fields + [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# What the JSON reader is asked for: times stay text and are typed afterwards.
EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("page", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

WIDENED_EVENT_JSON_SCHEMA = T.StructType(EVENT_JSON_SCHEMA.fields + [
    T.StructField(n, T.StringType()) for n in WIDENED_EVENT_FIELDS])

TYPED_EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("page", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

WIDENED_TYPED_EVENT_SCHEMA = T.StructType(TYPED_EVENT_SCHEMA.fields + [
    T.StructField(n, T.StringType()) for n in WIDENED_EVENT_FIELDS])

SILVER_EVENT_SCHEMA = T.StructType(TYPED_EVENT_SCHEMA.fields + [
    T.StructField("event_date", T.DateType())])

FACT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("daily_visits", T.LongType()),
    T.StructField("daily_orders", T.LongType()),
    T.StructField("daily_revenue", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("daily_conversion_rate", T.DoubleType()),
    T.StructField("overall_conversion_rate", T.DoubleType()),
    T.StructField("inserted_at", T.DateType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
