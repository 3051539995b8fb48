"""Typing (bronze) and cleaning (silver) of orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PIPELINE_TZ
from ..functions.parsing import local_date
from ..operators.dedup import deduplicate
from ..schemas import EVENT_KEY
from ..sources.lines import typed_order_columns


def type_orders(text_orders: DataFrame) -> DataFrame:
    """Bronze typing of orders read as text: amount to double, date to date.

    Keeps every row and the column order; text columns are untouched.
    """
    return text_orders.select(*typed_order_columns())


def clean_orders(typed: DataFrame) -> DataFrame:
    """Silver orders: one row per exact ``order_id`` text (NULL ids form one
    group), survivor smallest by date, customer, channel, amount (NULLs
    last), plus the date's year, month and day."""
    survivors = deduplicate(
        typed.select("order_id", "order_date", "customer_id", "sales_channel", "total_amount"),
        ["order_id"], ["order_date", "customer_id", "sales_channel", "total_amount"])
    return survivors.withColumns({
        "year": F.year("order_date"),
        "month": F.month("order_date"),
        "day": F.dayofmonth("order_date"),
    })


def clean_events(typed: DataFrame, tz: str = PIPELINE_TZ) -> DataFrame:
    """Silver events: one row per (event_time, customer_id, page, session_id),
    NULLs equal, survivor smallest by channel then device (NULLs last), plus
    the local event date in ``tz``."""
    survivors = deduplicate(
        typed.select("event_time", "customer_id", "page", "channel", "device", "session_id"),
        EVENT_KEY, ["channel", "device"])
    return survivors.withColumn("event_date", local_date("event_time", tz))
