"""What follows a cart or a search, on small made-up events."""

import datetime as dt

import pytest

from shoplake.plans import customers, traffic
from shoplake.plans.refine import clean_events

EVENTS = "event_time timestamp, customer_id int, page string, channel string, device string, session_id string"


def events(spark, rows):
    """Silver events from (UTC time on 2 March 2024 or None, customer, page, session)."""
    at = [(t and dt.datetime.fromisoformat(f"2024-03-02T{t}+00:00"), *rest) for t, *rest in rows]
    return clean_events(spark.createDataFrame([(t, c, page, "paid", "mobile", s) for t, c, page, s in at], EVENTS))


def test_abandoned_carts(spark):
    ev = events(spark, [
        ("02:50:00", 1, "/product/9", "a"), ("02:59:59", 1, " /Cart/ ", "a"), ("03:10:00", 1, "/product/2?x=1", "a"),
        ("02:59:59", 2, "/cart", "b"), ("03:00:00", 3, "/cart", "c"), ("03:20:00", 3, "/checkout", "c"),
        ("12:00:00", 4, "/cart", "d"), ("12:30:01", 4, "/cart", "d"), (None, 5, "/cart", "e"), ("12:00:00", None, "/cart", "f"),
        ("12:00:00", 6, "/home", "g")])
    # 03:00 UTC is midnight in Sao Paulo: the carts of customers 1 and 2 belong to 1 March.
    orders = spark.createDataFrame(
        [("o1", dt.date(2024, 3, 3), "1"), ("o2", dt.date(2024, 3, 2), " 2 "), ("o3", dt.date(2024, 3, 1), "3"), ("o4", None, "4")],
        "order_id string, order_date date, customer_id string").selectExpr("*", "'paid' AS sales_channel", "1D AS total_amount")
    got = customers.abandoned_carts(orders, ev).orderBy("customer_id", "session_start").collect()
    assert [(r["customer_id"], r["reached_checkout"], r["products"]) for r in got] == [
        (1, False, [2, 9]), (3, True, []), (4, False, []), (4, False, [])]
    assert traffic.session_carts(ev.limit(0)).count() == 0


@pytest.mark.parametrize("page, term", [
    ("/search?q=Red  shoes", "red shoes"), (" /SEARCH?q=caf\u00e9/ ", "caf\u00e9"), ("/search?q=a /&page=2", "a"), ("/search?q=%20b", "%20b"),
    ("/search?q=", None), ("/search?q= &x=1", None), ("/search", None), ("/search?p=1&q=a", None), (None, None)])
def test_search_term(spark, page, term):
    assert spark.createDataFrame([(page,)], "page string").select(traffic.search_term("page")).first()[0] == term


def test_search_term_performance(spark):
    ev = events(spark, [
        ("10:00:00", 1, "/search?q=shoes", "a"), ("10:00:00", 1, "/product/1", "a"), ("10:05:00", 1, "/search?q=hats", "a"),
        ("10:06:00", 1, "/checkout", "a"), ("10:00:00", 2, "/product/1", "b"), ("10:01:00", 2, "/search?q=Shoes", "b"),
        (None, 2, "/product/2", "b"), (None, 3, "/search?q=hats", "c"), ("10:00:00", 3, "/checkout", "c"),
        ("10:00:00", 4, "/search?q=hats", None), ("10:01:00", 4, "/product/1", None)])
    got = {r["term"]: tuple(r[1:]) for r in traffic.search_term_performance(ev).collect()}
    assert got == {"shoes": (2, 2, 1, 1), "hats": (3, 2, 0, 1)}
