"""Traffic reports over silver events.

Every function takes silver events (event_time, customer_id, page, channel,
device, session_id, event_date) and returns a report DataFrame.  Per-day and
per-page reports are aggregations with map-side combine; ordered per-customer
and per-session logic goes through :mod:`shoplake.operators.ordered`, which
splits a hot key over many tasks; top-k lists are the only row limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import PIPELINE_TZ
from ..functions.parsing import local_datetime, instant_of_local, local_hour
from ..functions.ratios import safe_ratio
from ..functions.text import channel_key, device_key, page_key, page_type, product_id, strip_ws
from ..operators.dedup import order_struct
from ..operators.graph import connected_components, pagerank
from ..operators.ordered import peak_in_window, previous_row, session_starts
from ..operators.pairs import pair_counts
from ..operators.scalars import with_totals

SESSION_GAP_SECONDS = 30 * 60


def visits_per_day(events: DataFrame) -> DataFrame:
    """Event rows per event date, NULL included."""
    return events.groupBy("event_date").agg(F.count(F.lit(1)).alias("visits"))


def distinct_visitors_daily(events: DataFrame) -> DataFrame:
    """Exact distinct customers and sessions, and rows, per event date."""
    return events.groupBy("event_date").agg(
        F.countDistinct("customer_id").alias("visitors"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def approx_distinct_visitors_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per event date (exact rows)."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("visitors_approx"),
        F.count(F.lit(1)).alias("events"))


def hourly_traffic(events: DataFrame, tz: str = PIPELINE_TZ) -> DataFrame:
    """Rows, distinct customers and sessions per local date and hour."""
    return (events.filter(F.col("event_time").isNotNull())
            .groupBy("event_date", local_hour("event_time", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("visitors"),
                 F.countDistinct("session_id").alias("sessions")))


def top_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page keys per day (ties by key)."""
    views = (events.filter(F.col("event_date").isNotNull())
             .select("event_date", page_key("page").alias("page"))
             .filter(F.col("page").isNotNull())
             .groupBy("event_date", "page").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("page").asc())
    return (views.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int").alias("rank"), "page", "views"))


def product_views(events: DataFrame) -> DataFrame:
    """Silver events on '/product/<digits>' pages, with their product id."""
    return (events.withColumn("product_id", product_id(page_key("page")))
            .filter(F.col("product_id").isNotNull()))


def top_products(events: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most viewed products with distinct viewers and view share."""
    per = (product_views(events).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("views"),
                F.countDistinct("customer_id").alias("viewers")))
    per = with_totals(per, per.agg(F.sum("views").alias("total"))).withColumn("share", F.col("views") / F.col("total"))
    top = per.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "views",
                      "viewers", "share")


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("slack", T.LongType()),
])


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[int, int] = {}
        slack = 0
        for pdf in batches:
            for item, n in pdf["product_id"].value_counts().items():
                counters[int(item)] = counters.get(int(item), 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                slack += cut
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        rows = [(i, c, 0) for i, c in counters.items()] + [(None, 0, slack)]
        yield pd.DataFrame(rows, columns=["product_id", "count", "slack"]).astype(
            {"count": "int64", "slack": "int64"})
    return summarise


def approx_top_products(events: DataFrame, k: int = 50, capacity: int = 2000,
                        min_share: float = 0.006) -> DataFrame:
    """Heavy-hitter products by views in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters
    and ships only that; summaries add up across tasks.  An estimate is the
    summed counter plus the summed decrements, so it never undercounts and
    overcounts by at most 1/(capacity+1) of all product views.  Products whose
    estimate reaches ``min_share`` of all views are listed, up to ``k``.
    """
    views = product_views(events).select("product_id")
    summaries = views.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("product_id").agg(F.sum("count").alias("count"),
                                                 F.sum("slack").alias("slack"))
    totals = merged.agg(
        F.sum(F.when(F.col("product_id").isNull(), F.col("slack"))).alias("slack_total"),
        F.sum("count").alias("kept"))
    totals = with_totals(totals, views.agg(F.count(F.lit(1)).alias("n")))
    est = (with_totals(merged.filter(F.col("product_id").isNotNull()), totals)
           .select("product_id",
                   (F.col("count") + F.coalesce("slack_total", F.lit(0))).alias("views_approx"),
                   "n"))
    return (est.filter(F.col("views_approx") >= F.col("n") * F.lit(min_share))
            .orderBy(F.col("views_approx").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", F.col("views_approx").cast("bigint")))


def checkout_funnel_daily(events: DataFrame) -> DataFrame:
    """Sessions per day reaching product, cart-after-product and checkout-after-cart."""
    ev = (events.filter(F.col("session_id").isNotNull())
          .select("session_id", "event_time", "event_date", page_key("page").alias("k")))
    is_product = F.col("k").startswith("/product/")
    sessions = ev.groupBy("session_id").agg(
        F.min(F.when(F.col("event_time").isNotNull(),
                     F.struct("event_time", "event_date"))).alias("first"),
        F.max(F.coalesce(is_product, F.lit(False))).alias("has_product"),
        F.min(F.when(is_product, F.col("event_time"))).alias("p_time"))
    sessions = sessions.filter(F.col("first").isNotNull())
    carts = (ev.filter((F.col("k") == "/cart") & F.col("event_time").isNotNull())
             .join(sessions.select("session_id", "p_time"), "session_id")
             .filter(F.col("event_time") >= F.col("p_time"))
             .groupBy("session_id").agg(F.min("event_time").alias("c_time")))
    checkouts = (ev.filter((F.col("k") == "/checkout") & F.col("event_time").isNotNull())
                 .join(carts, "session_id")
                 .filter(F.col("event_time") >= F.col("c_time"))
                 .select("session_id").distinct().withColumn("checked_out", F.lit(True)))
    joined = (sessions.join(carts, "session_id", "left").join(checkouts, "session_id", "left"))
    return joined.groupBy(F.col("first.event_date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("has_product"), 1)).alias("product_sessions"),
        F.count("c_time").alias("cart_sessions"),
        F.count("checked_out").alias("checkout_sessions"))


def sessionize_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits rebuilt from behaviour: per customer, a new session after a gap
    of more than ``gap_seconds``."""
    ev = events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    ev = session_starts(ev, ["customer_id"], "event_time", gap_seconds)
    checkout = F.lower(strip_ws("page")) == "/checkout"
    return ev.groupBy("customer_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("page").alias("pages"),
        F.max(F.coalesce(checkout, F.lit(False))).alias("checkout"))


def session_carts(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Rebuilt sessions that visited the cart: when they last did, whether they reached the
    checkout, and the distinct products they viewed, ascending."""
    ev = events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    ev = (session_starts(ev, ["customer_id"], "event_time", gap_seconds)
          .select("customer_id", "session_start", "event_time", page_key("page").alias("key")))
    sessions = ev.groupBy("customer_id", "session_start").agg(
        F.max(F.when(F.col("key") == "/cart", F.col("event_time"))).alias("cart_time"),
        F.max(F.coalesce(F.col("key") == "/checkout", F.lit(False))).alias("reached_checkout"),
        F.sort_array(F.collect_set(product_id("key"))).alias("products"))
    return sessions.filter(F.col("cart_time").isNotNull())


def search_term(page) -> F.Column:
    """The term of a '/search?q=<term>' page, else NULL: lower-cased, up to the next '&', without
    trailing '/', white space collapsed."""
    text = F.regexp_extract(F.lower(strip_ws(page)), r"^/search\?q=([^&]*)", 1)
    term = F.regexp_replace(strip_ws(F.regexp_replace(text, "/+$", "")), r"\s+", " ")
    return F.nullif(term, F.lit(""))


def search_term_performance(events: DataFrame) -> DataFrame:
    """Searches per term, the sessions they came from, and how many of these went on to view a product or check out.

    What followed a search is told by two times: a session's first search for the term and its last
    product view (or checkout).  Events are never paired with each other.
    """
    key = page_key("page")
    searches = (events.select(search_term("page").alias("term"), "session_id", "event_time").filter(F.col("term").isNotNull())
                .groupBy("term", "session_id").agg(F.count(F.lit(1)).alias("searches"), F.min("event_time").alias("searched")))
    followed = (events.filter(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
                .select("session_id", F.when(product_id(key).isNotNull(), F.col("event_time")).alias("viewed"),
                        F.when(key == "/checkout", F.col("event_time")).alias("checked_out"))
                .filter(F.coalesce("viewed", "checked_out").isNotNull())
                .groupBy("session_id").agg(F.max("viewed").alias("viewed"), F.max("checked_out").alias("checked_out")))
    return searches.join(followed, "session_id", "left").groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count("session_id").alias("sessions"),
        F.count_if(F.col("viewed") >= F.col("searched")).alias("product_sessions"),
        F.count_if(F.col("checked_out") >= F.col("searched")).alias("checkout_sessions"))


def session_conversion_segments(events: DataFrame,
                                gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Checkout rate of rebuilt sessions by first channel, device and length."""
    ev = events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    ev = session_starts(ev, ["customer_id"], "event_time", gap_seconds)
    checkout = F.lower(strip_ws("page")) == "/checkout"
    first = F.min(F.struct(order_struct(["event_time", "channel", "device"]).alias("o"),
                           F.col("channel").alias("channel"), F.col("device").alias("device")))
    s = ev.groupBy("customer_id", "session_start").agg(
        first.alias("first"), F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(checkout, F.lit(False))).alias("checkout"))
    n = F.col("events")
    bucket = (F.when(n == 1, "1").when(n <= 4, "2-4").when(n <= 9, "5-9").otherwise("10+"))
    dev = device_key("first.device")
    s = s.select(channel_key("first.channel").alias("channel"),
                 F.when(dev.isNull() | (dev == ""), "unknown").otherwise(dev).alias("device"),
                 bucket.alias("length_bucket"), "checkout")
    return (s.groupBy("channel", "device", "length_bucket")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("checkout"), 1)).alias("checkout_sessions"))
            .withColumn("checkout_rate", safe_ratio("checkout_sessions", "sessions")))


def _session_steps(events: DataFrame) -> DataFrame:
    """Consecutive events within each session, ordered by time, page key, channel."""
    ev = (events.filter(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
          .select("session_id", "event_time", "channel", page_key("page").alias("page_key")))
    ev = ev.withColumn("page_type", page_type("page_key"))
    steps = previous_row(ev, ["session_id"], "event_time", ["page_key", "channel"],
                         ["page_key", "page_type"])
    return steps.filter(F.col("prev_page_type").isNotNull())


def page_transition_counts(events: DataFrame) -> DataFrame:
    """Transitions between page types of consecutive events in a session."""
    counts = (_session_steps(events)
              .groupBy(F.col("prev_page_type").alias("from_type"),
                       F.col("page_type").alias("to_type"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    w = Window.partitionBy("from_type")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def page_rank_pages(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of page keys in the graph of consecutive page views."""
    steps = _session_steps(events)
    edges = (steps.filter(F.col("prev_page_key").isNotNull() & F.col("page_key").isNotNull()
                          & (F.col("prev_page_key") != F.col("page_key")))
             .groupBy(F.col("prev_page_key").alias("src"), F.col("page_key").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = (events.select(page_key("page").alias("node"))
             .filter(F.col("node").isNotNull()).distinct())
    ranks = pagerank(edges, damping=damping, nodes=nodes)
    return ranks.select(F.col("node").alias("page"), "rank")


def product_co_views(events: DataFrame, k: int = 100) -> DataFrame:
    """Product pairs viewed in the most sessions, ranks 1..``k``."""
    views = product_views(events).filter(F.col("session_id").isNotNull())
    pairs = pair_counts(views, "session_id", "product_id")
    top = pairs.orderBy(F.col("groups").desc(), "item_a", "item_b").limit(k)
    w = Window.orderBy(F.col("groups").desc(), "item_a", "item_b")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                      F.col("groups").alias("sessions"))


def identity_stitching(events: DataFrame) -> DataFrame:
    """Customers linked through shared sessions, as connected components.

    Each session links its customers to the session's smallest customer id
    (a star, not all pairs), which keeps every component connected.
    """
    ev = events.filter(F.col("customer_id").isNotNull())
    members = ev.filter(F.col("session_id").isNotNull()).select("session_id", "customer_id") \
        .distinct()
    hubs = members.groupBy("session_id").agg(F.min("customer_id").alias("hub"))
    edges = (members.join(hubs, "session_id")
             .filter(F.col("customer_id") != F.col("hub"))
             .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")).distinct())
    nodes = ev.select(F.col("customer_id").alias("node")).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").cast("int").alias("customer_id"),
                    F.col("component").cast("int").alias("person_id"), "component_size"))


def bot_traffic_detection(events: DataFrame, min_peak: int = 20,
                          width_seconds: int = 60) -> DataFrame:
    """Customers whose busiest minute holds at least ``min_peak`` events."""
    timed = events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    peaks = peak_in_window(timed, ["customer_id"], "event_time", width_seconds,
                           "peak_per_minute").filter(F.col("peak_per_minute") >= min_peak)
    counts = timed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    total = events.agg(F.count(F.lit(1)).alias("total"))
    return (with_totals(peaks.join(counts, "customer_id"), total)
            .select("customer_id", "events", (F.col("events") / F.col("total")).alias("share"),
                    F.col("peak_per_minute").cast("bigint")))


def traffic_anomaly_daily(events: DataFrame, lookback_days: int = 28, min_days: int = 14,
                          threshold: float = 3.0) -> DataFrame:
    """Days whose visits lie more than ``threshold`` deviations from the
    previous ``lookback_days`` days (one row per day, so one small window)."""
    days = visits_per_day(events).filter(F.col("event_date").isNotNull())
    day_no = F.datediff("event_date", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-lookback_days, -1)
    days = days.withColumns({
        "_n": F.count(F.lit(1)).over(w),
        "_mean": F.avg("visits").over(w),
        "_std": F.stddev_pop("visits").over(w),
    })
    enough = F.col("_n") >= min_days
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    z = F.when(std != 0, (F.col("visits") - mean) / std)
    return days.select("event_date", "visits", mean.alias("baseline_mean"),
                       std.alias("baseline_std"), z.alias("z"),
                       F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"))


def new_vs_returning_visitors(events: DataFrame) -> DataFrame:
    """Per day, customers seen for the first time and returning customers."""
    active = (events.filter(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
              .select("customer_id", "event_date").distinct())
    first = active.groupBy("customer_id").agg(F.min("event_date").alias("first_date"))
    return (active.join(first, "customer_id").groupBy("event_date").agg(
        F.count(F.when(F.col("event_date") == F.col("first_date"), 1)).alias("new_visitors"),
        F.count(F.when(F.col("event_date") > F.col("first_date"), 1)).alias("returning_visitors")))


def channel_device_pivot(events: DataFrame) -> DataFrame:
    """Daily rows per normalised channel with counts per device column."""
    ev = (events.filter(F.col("event_date").isNotNull())
          .select("event_date", channel_key("channel").alias("channel"),
                  device_key("device").alias("d")))
    counts = {name: F.count(F.when(F.col("d") == name, 1)).alias(name)
              for name in ("mobile", "desktop", "tablet")}
    other = F.count(F.when(F.col("d").isNull() | ~F.col("d").isin("mobile", "desktop", "tablet"),
                           1)).alias("other")
    return ev.groupBy("event_date", "channel").agg(*counts.values(), other)


def hourly_window_start(ts, tz: str = PIPELINE_TZ):
    """Instant at which the local hour of ``ts`` began."""
    return instant_of_local(F.date_trunc("hour", local_datetime(ts, tz)), tz)


def event_sample_by_day(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of silver events: each row is kept independently
    with probability ``fraction``, decided by a seeded hash of its event key,
    so every day is sampled in proportion and reruns keep the same rows."""
    buckets = 1_000_000
    h = F.xxhash64(F.lit(seed), "event_time", "customer_id", "page", "session_id")
    return events.filter(F.pmod(h, F.lit(buckets)) < F.lit(int(round(fraction * buckets))))
