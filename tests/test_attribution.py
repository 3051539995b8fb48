"""Markov removal effects on made-up paths with known answers."""

import datetime as dt

from shoplake.plans.attribution import markov_channel_attribution


def test_removal_effects(spark):
    t = dt.datetime(2024, 3, 1, 10)
    # Made up: customer 1 visits via paid then email and orders; customer 2
    # visits via email only and does not; customer 3 via social and orders.
    events = spark.createDataFrame([
        (1, t, "paid", dt.date(2024, 3, 1)), (1, t + dt.timedelta(hours=1), "Email ", dt.date(2024, 3, 1)),
        (2, t, "email", dt.date(2024, 3, 1)),
        (3, t, "social", dt.date(2024, 3, 1)), (3, t + dt.timedelta(minutes=5), "social", dt.date(2024, 3, 1)),
    ], "customer_id int, event_time timestamp, channel string, event_date date")
    orders = spark.createDataFrame([("o1", dt.date(2024, 3, 2), "1", 10.0), ("o3", dt.date(2024, 3, 2), " 3", 5.0)],
                                   "order_id string, order_date date, customer_id string, total_amount double")
    got = {r["channel"]: r for r in markov_channel_attribution(orders, events).collect()}
    # Chain: start -> paid 1/3, email 1/3, social 1/3; paid -> email;
    # email -> conversion 1/2, null 1/2; social -> conversion.  P = 1/3*1/2 + 1/3*1/2 + 1/3 = 2/3.
    assert abs(got["social"]["removal_effect"] - 0.5) < 1e-12
    assert abs(got["email"]["removal_effect"] - 0.5) < 1e-12
    assert abs(got["paid"]["removal_effect"] - 0.25) < 1e-12
    assert abs(sum(r["attributed_conversions"] for r in got.values()) - 2) < 1e-12
